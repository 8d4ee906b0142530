-- Stem rows of the procedure domain.
SELECT id AS procedure_occurrence_id, person_id, concept_id AS procedure_concept_id,
       start_date AS procedure_date, start_datetime AS procedure_datetime,
       type_concept_id AS procedure_type_concept_id, CAST(NULL AS INTEGER) AS modifier_concept_id,
       CAST(NULL AS BIGINT) AS quantity, provider_id, visit_occurrence_id,
       CAST(NULL AS BIGINT) AS visit_detail_id, source_value AS procedure_source_value,
       source_concept_id AS procedure_source_concept_id, CAST(NULL AS VARCHAR) AS modifier_source_value
FROM {{stem}} WHERE domain_id = 'Procedure'
