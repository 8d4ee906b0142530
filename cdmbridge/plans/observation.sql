-- Stem rows of the observation domain, unmapped events included.
SELECT id AS observation_id, person_id, concept_id AS observation_concept_id, start_date AS observation_date,
       start_datetime AS observation_datetime, type_concept_id AS observation_type_concept_id,
       value_as_number, value_as_string, value_as_concept_id, CAST(NULL AS INTEGER) AS qualifier_concept_id,
       unit_concept_id, provider_id, visit_occurrence_id, CAST(NULL AS BIGINT) AS visit_detail_id,
       source_value AS observation_source_value, source_concept_id AS observation_source_concept_id,
       unit_source_value, CAST(NULL AS VARCHAR) AS qualifier_source_value
FROM {{stem}} WHERE domain_id = 'Observation'
