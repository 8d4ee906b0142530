-- Stem rows of the drug domain.
SELECT id AS drug_exposure_id, person_id, concept_id AS drug_concept_id,
       start_date AS drug_exposure_start_date, start_datetime AS drug_exposure_start_datetime,
       end_date AS drug_exposure_end_date, CAST(end_date AS TIMESTAMP) AS drug_exposure_end_datetime,
       CAST(NULL AS DATE) AS verbatim_end_date, type_concept_id AS drug_type_concept_id,
       CAST(NULL AS VARCHAR) AS stop_reason, CAST(NULL AS INTEGER) AS refills,
       CAST(NULL AS DECIMAL(28,8)) AS quantity, CAST(NULL AS INTEGER) AS days_supply, sig,
       CAST(NULL AS INTEGER) AS route_concept_id, CAST(NULL AS VARCHAR) AS lot_number, provider_id,
       visit_occurrence_id, CAST(NULL AS BIGINT) AS visit_detail_id, source_value AS drug_source_value,
       source_concept_id AS drug_source_concept_id, CAST(NULL AS VARCHAR) AS route_source_value,
       CAST(NULL AS VARCHAR) AS dose_unit_source_value
FROM {{stem}} WHERE domain_id = 'Drug'
