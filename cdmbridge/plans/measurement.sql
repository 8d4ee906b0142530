-- Stem rows of the measurement domain.
SELECT id AS measurement_id, person_id, concept_id AS measurement_concept_id, start_date AS measurement_date,
       start_datetime AS measurement_datetime, CAST(NULL AS VARCHAR) AS measurement_time,
       type_concept_id AS measurement_type_concept_id, operator_concept_id, value_as_number,
       value_as_concept_id, unit_concept_id, range_low, range_high, provider_id, visit_occurrence_id,
       CAST(NULL AS BIGINT) AS visit_detail_id, source_value AS measurement_source_value,
       source_concept_id AS measurement_source_concept_id, unit_source_value, value_source_value
FROM {{stem}} WHERE domain_id = 'Measurement'
