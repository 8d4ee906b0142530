-- Research-quality patients.
SELECT patid AS person_id,
       CASE WHEN gender = 1 THEN 8507 ELSE 8532 END AS gender_concept_id,
       yob AS year_of_birth, mob AS month_of_birth,
       CAST(NULL AS INTEGER) AS day_of_birth, CAST(NULL AS TIMESTAMP) AS birth_datetime,
       0 AS race_concept_id, 0 AS ethnicity_concept_id,
       CAST(NULL AS BIGINT) AS location_id, CAST(NULL AS BIGINT) AS provider_id,
       patid % 100000 AS care_site_id, CAST(patid AS VARCHAR) AS person_source_value,
       CAST(gender AS VARCHAR) AS gender_source_value, 0 AS gender_source_concept_id,
       CAST(NULL AS VARCHAR) AS race_source_value, 0 AS race_source_concept_id,
       CAST(NULL AS VARCHAR) AS ethnicity_source_value, 0 AS ethnicity_source_concept_id
FROM patient
WHERE accept = 1 AND gender IN (1, 2) AND yob > 1875
  AND (deathdate IS NULL OR deathdate >= crd)
