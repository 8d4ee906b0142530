-- Deaths by recorded date or transfer out for death.
SELECT patid AS person_id, COALESCE(deathdate, tod) AS death_date,
       CAST(deathdate AS TIMESTAMP) AS death_datetime, 32815 AS death_type_concept_id,
       0 AS cause_concept_id, '0' AS cause_source_value, 0 AS cause_source_concept_id
FROM patient
WHERE accept = 1 AND gender IN (1, 2) AND yob > 1875
  AND ((deathdate IS NOT NULL AND deathdate >= crd)
       OR (tod IS NOT NULL AND CAST(toreason AS VARCHAR) IN ('1', 'death')))
