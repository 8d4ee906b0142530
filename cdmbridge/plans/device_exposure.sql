-- Stem rows of the device domain.
SELECT id AS device_exposure_id, person_id, concept_id AS device_concept_id,
       start_date AS device_exposure_start_date, start_datetime AS device_exposure_start_datetime,
       end_date AS device_exposure_end_date, CAST(end_date AS TIMESTAMP) AS device_exposure_end_datetime,
       type_concept_id AS device_type_concept_id, CAST(NULL AS VARCHAR) AS unique_device_id,
       CAST(NULL AS DECIMAL(28,8)) AS quantity, provider_id, visit_occurrence_id,
       CAST(NULL AS BIGINT) AS visit_detail_id, source_value AS device_source_value,
       source_concept_id AS device_source_concept_id
FROM {{stem}} WHERE domain_id = 'Device'
