-- Operator, unit and qualifier lookup texts to standard concepts.
WITH cand AS (SELECT * FROM concept WHERE standard_concept = 'S' AND invalid_reason IS NULL)
SELECT l.lookup_type_id, l.code, l.text,
       CASE l.lookup_type_id
         WHEN 56 THEN COALESCE((SELECT MIN(concept_id) FROM cand
                                WHERE domain_id = 'Meas Value Operator' AND concept_name = l.text), 0)
         WHEN 83 THEN (SELECT MIN(concept_id) FROM cand WHERE vocabulary_id = 'UCUM' AND concept_code = l.text)
         ELSE (SELECT MIN(concept_id) FROM cand WHERE domain_id = 'Meas Value' AND concept_name = l.text)
       END AS concept_id
FROM lookup l WHERE l.lookup_type_id IN (56, 83, 85)
