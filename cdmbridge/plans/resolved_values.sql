-- Decoded values with their value concept: condition code, drug code or qualifier.
WITH av AS {{additional_values}}, s2std AS {{source_to_standard}},
std AS (SELECT * FROM s2std WHERE target_standard_concept = 'S' AND target_invalid_reason IS NULL),
r AS (SELECT source_code, MIN(target_concept_id) AS cid FROM std WHERE source_vocabulary_id = 'Read' GROUP BY source_code),
g AS (SELECT source_code, MIN(target_concept_id) AS cid FROM std
      WHERE source_vocabulary_id IN ('Gemscript', 'gemscript') GROUP BY source_code),
q AS (SELECT concept_name, MIN(concept_id) AS cid FROM concept
      WHERE standard_concept = 'S' AND invalid_reason IS NULL AND domain_id = 'Meas Value' GROUP BY concept_name)
SELECT av.*,
       CASE WHEN av.data = 'Read code for condition' THEN r.cid
            WHEN av.data = 'Drug code' THEN g.cid
            WHEN av.qualifier_source_value IS NOT NULL THEN q.cid END AS value_as_concept_id
FROM av LEFT JOIN r ON r.source_code = av.value_as_string
LEFT JOIN g ON g.source_code = av.value_as_string
LEFT JOIN q ON q.concept_name = av.qualifier_source_value
