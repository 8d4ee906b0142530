-- Read and Gemscript codes in use that have no standard, valid target.
WITH s2std AS {{source_to_standard}},
mapped AS (
  SELECT DISTINCT source_vocabulary_id, source_code FROM s2std
  WHERE target_standard_concept = 'S' AND target_invalid_reason IS NULL),
used AS (
  SELECT 'Read' AS source_vocabulary, m.read_code AS source_code, c.patid
  FROM clinical c JOIN medical m ON c.medcode = m.medcode
  WHERE NOT EXISTS (SELECT 1 FROM mapped x WHERE x.source_vocabulary_id = 'Read' AND x.source_code = m.read_code)
  UNION ALL
  SELECT 'Gemscript', p.gemscriptcode, t.patid
  FROM therapy t JOIN product p ON t.prodcode = p.prodcode
  WHERE NOT EXISTS (SELECT 1 FROM mapped x WHERE x.source_vocabulary_id IN ('Gemscript', 'gemscript')
                    AND x.source_code = p.gemscriptcode))
SELECT source_vocabulary, source_code, COUNT(*) AS event_count, COUNT(DISTINCT patid) AS person_count
FROM used GROUP BY source_vocabulary, source_code
