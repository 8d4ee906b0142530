-- Stem rows of the specimen domain.
SELECT id AS specimen_id, person_id, concept_id AS specimen_concept_id,
       type_concept_id AS specimen_type_concept_id, start_date AS specimen_date,
       start_datetime AS specimen_datetime, CAST(NULL AS DECIMAL(28,8)) AS quantity, unit_concept_id,
       CAST(NULL AS INTEGER) AS anatomic_site_concept_id, CAST(NULL AS INTEGER) AS disease_status_concept_id,
       CAST(NULL AS VARCHAR) AS specimen_source_id, source_value AS specimen_source_value, unit_source_value,
       CAST(NULL AS VARCHAR) AS anatomic_site_source_value, CAST(NULL AS VARCHAR) AS disease_status_source_value
FROM {{stem}} WHERE domain_id = 'Specimen'
