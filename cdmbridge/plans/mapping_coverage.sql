-- Share of clinical and therapy rows and codes that map to a standard concept.
WITH s2std AS {{source_to_standard}},
mapped AS (
  SELECT DISTINCT source_vocabulary_id, source_code FROM s2std
  WHERE target_standard_concept = 'S' AND target_invalid_reason IS NULL),
rows_ AS (
  SELECT 'clinical' AS feed, m.read_code AS code,
         EXISTS (SELECT 1 FROM mapped x WHERE x.source_vocabulary_id = 'Read' AND x.source_code = m.read_code) AS ok
  FROM clinical c JOIN medical m ON c.medcode = m.medcode
  UNION ALL
  SELECT 'therapy', p.gemscriptcode,
         EXISTS (SELECT 1 FROM mapped x WHERE x.source_vocabulary_id IN ('Gemscript', 'gemscript')
                 AND x.source_code = p.gemscriptcode)
  FROM therapy t JOIN product p ON t.prodcode = p.prodcode)
SELECT feed, COUNT(*) AS rows_total, COUNT(*) FILTER (WHERE ok) AS rows_mapped,
       COUNT(DISTINCT code) AS codes_total, COUNT(DISTINCT code) FILTER (WHERE ok) AS codes_mapped,
       CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE ok) AS DOUBLE) / COUNT(*) END AS share_mapped
FROM rows_ GROUP BY feed
