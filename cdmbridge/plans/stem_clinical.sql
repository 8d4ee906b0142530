-- Clinical events on visit days as stem rows.
WITH c AS {{clinical_coded}}, v AS {{visit_occurrence}}
SELECT c.domain_id, c.patid AS person_id, v.visit_occurrence_id, c.staffid AS provider_id,
       CAST(c.eventdate AS TIMESTAMP) AS start_datetime, c.concept_id, c.read_code AS source_value,
       c.source_concept_id, 32827 AS type_concept_id, c.eventdate AS start_date,
       CAST(NULL AS INTEGER) AS operator_concept_id, CAST(NULL AS INTEGER) AS unit_concept_id,
       CAST(NULL AS VARCHAR) AS unit_source_value, CAST(NULL AS DATE) AS end_date, CAST(NULL AS VARCHAR) AS sig,
       CAST(NULL AS DECIMAL(28,8)) AS range_high, CAST(NULL AS DECIMAL(28,8)) AS range_low,
       CAST(NULL AS DECIMAL(28,8)) AS value_as_number, CAST(NULL AS INTEGER) AS value_as_concept_id,
       CAST(NULL AS VARCHAR) AS value_source_value, CAST(NULL AS VARCHAR) AS value_as_string
FROM c JOIN v ON v.person_id = c.patid AND v.visit_start_date = c.eventdate
