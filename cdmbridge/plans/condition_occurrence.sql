-- Stem rows of condition domains.
SELECT id AS condition_occurrence_id, person_id, concept_id AS condition_concept_id,
       start_date AS condition_start_date, start_datetime AS condition_start_datetime,
       end_date AS condition_end_date, CAST(end_date AS TIMESTAMP) AS condition_end_datetime,
       type_concept_id AS condition_type_concept_id, CAST(NULL AS INTEGER) AS condition_status_concept_id,
       CAST(NULL AS VARCHAR) AS condition_status_source_value, CAST(NULL AS VARCHAR) AS stop_reason,
       provider_id, visit_occurrence_id, CAST(NULL AS BIGINT) AS visit_detail_id,
       source_value AS condition_source_value, source_concept_id AS condition_source_concept_id
FROM {{stem}} WHERE domain_id IN ('Condition', 'Condition Status')
