-- Records and people of every concept, alone and together with its descendants.
WITH events AS MATERIALIZED (
  SELECT person_id, condition_concept_id AS concept_id FROM {{condition_occurrence}}
  UNION ALL SELECT person_id, device_concept_id FROM {{device_exposure}}
  UNION ALL SELECT person_id, measurement_concept_id FROM {{measurement}}
  UNION ALL SELECT person_id, drug_concept_id FROM {{drug_exposure}}
  UNION ALL SELECT person_id, procedure_concept_id FROM {{procedure_occurrence}}
  UNION ALL SELECT person_id, observation_concept_id FROM {{observation}}
  UNION ALL SELECT person_id, specimen_concept_id FROM {{specimen}}),
used AS (SELECT * FROM events WHERE concept_id <> 0),
reach AS (SELECT ancestor_concept_id AS concept_id, descendant_concept_id AS below FROM {{concept_ancestor}}
          UNION SELECT concept_id, concept_id FROM used)
SELECT r.concept_id, COUNT(*) FILTER (WHERE r.below = r.concept_id) AS record_count,
       COUNT(DISTINCT u.person_id) FILTER (WHERE r.below = r.concept_id) AS person_count,
       COUNT(*) AS total_record_count, COUNT(DISTINCT u.person_id) AS total_person_count
FROM reach r JOIN used u ON u.concept_id = r.below
GROUP BY r.concept_id
