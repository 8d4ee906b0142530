-- Value concepts of decoded values.
SELECT patid, eventdate, enttype, data, value_as_string, qualifier_source_value, source_value, value_as_concept_id
FROM {{resolved_values}}
