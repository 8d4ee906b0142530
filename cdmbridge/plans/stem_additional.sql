-- Decoded values on visit days as stem rows, mapped through the local record-type vocabulary.
WITH rv AS {{resolved_values}}, v AS {{visit_occurrence}}, s2std AS {{source_to_standard}},
t AS (SELECT source_code, target_concept_id, target_domain_id FROM s2std
      WHERE source_vocabulary_id = 'LOCAL_ADD_ENTTYPE' AND target_standard_concept = 'S'
        AND target_invalid_reason IS NULL),
own AS (SELECT concept_code, arg_min(domain_id, concept_id) AS domain_id FROM concept
        WHERE vocabulary_id = 'LOCAL_ADD_ENTTYPE' GROUP BY concept_code),
u AS (SELECT concept_code, MIN(concept_id) AS cid FROM concept
      WHERE vocabulary_id = 'UCUM' AND standard_concept = 'S' AND invalid_reason IS NULL GROUP BY concept_code)
SELECT CASE WHEN t.target_concept_id IS NOT NULL THEN t.target_domain_id
            ELSE COALESCE(own.domain_id, 'Observation') END AS domain_id,
       rv.patid AS person_id, v.visit_occurrence_id, rv.staffid AS provider_id,
       CAST(rv.eventdate AS TIMESTAMP) AS start_datetime, t.target_concept_id AS concept_id,
       rv.source_value, 0 AS source_concept_id, 32851 AS type_concept_id, rv.eventdate AS start_date,
       CAST(NULL AS INTEGER) AS operator_concept_id, u.cid AS unit_concept_id, rv.unit_source_value,
       rv.eventdate AS end_date, CAST(NULL AS VARCHAR) AS sig,
       CAST(NULL AS DECIMAL(28,8)) AS range_high, CAST(NULL AS DECIMAL(28,8)) AS range_low,
       TRY_CAST(trim(rv.value_as_number) AS DECIMAL(28,8)) AS value_as_number, rv.value_as_concept_id,
       rv.qualifier_source_value AS value_source_value, rv.value_as_string
FROM rv JOIN v ON v.person_id = rv.patid AND v.visit_start_date = rv.eventdate
LEFT JOIN t ON t.source_code = rv.source_value
LEFT JOIN own ON own.concept_code = rv.source_value
LEFT JOIN u ON u.concept_code = rv.unit_source_value
