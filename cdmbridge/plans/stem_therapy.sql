-- Prescriptions on visit days as stem rows.
WITH t AS {{therapy_coded}}, v AS {{visit_occurrence}}
SELECT t.domain_id, t.patid AS person_id, v.visit_occurrence_id, t.staffid AS provider_id,
       CAST(t.eventdate AS TIMESTAMP) AS start_datetime, t.concept_id, t.gemscriptcode AS source_value,
       t.source_concept_id, 32838 AS type_concept_id, t.eventdate AS start_date,
       CAST(NULL AS INTEGER) AS operator_concept_id, CAST(NULL AS INTEGER) AS unit_concept_id,
       CAST(NULL AS VARCHAR) AS unit_source_value, t.end_date, CAST(NULL AS VARCHAR) AS sig,
       CAST(NULL AS DECIMAL(28,8)) AS range_high, CAST(NULL AS DECIMAL(28,8)) AS range_low,
       CAST(NULL AS DECIMAL(28,8)) AS value_as_number, CAST(NULL AS INTEGER) AS value_as_concept_id,
       CAST(NULL AS VARCHAR) AS value_source_value, CAST(NULL AS VARCHAR) AS value_as_string
FROM t JOIN v ON v.person_id = t.patid AND v.visit_start_date = t.eventdate
