-- Rows failing each basic check of the raw extract, per source table.
WITH copies AS (
  SELECT 'patient' AS table_name, (SELECT COUNT(*) FROM patient) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM patient)) AS failing_rows
  UNION ALL SELECT 'consultation', (SELECT COUNT(*) FROM consultation) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM consultation))
  UNION ALL SELECT 'clinical', (SELECT COUNT(*) FROM clinical) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM clinical))
  UNION ALL SELECT 'therapy', (SELECT COUNT(*) FROM therapy) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM therapy))
  UNION ALL SELECT 'additional', (SELECT COUNT(*) FROM additional) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM additional))
)
SELECT table_name, 'repeated_row' AS "check", CAST(failing_rows AS BIGINT) AS failing_rows FROM copies
UNION ALL SELECT 'consultation', 'null_eventdate', (SELECT COUNT(*) FROM consultation WHERE eventdate IS NULL)
UNION ALL SELECT 'clinical', 'null_eventdate', (SELECT COUNT(*) FROM clinical WHERE eventdate IS NULL)
UNION ALL SELECT 'therapy', 'null_eventdate', (SELECT COUNT(*) FROM therapy WHERE eventdate IS NULL)
UNION ALL SELECT 'consultation', 'unknown_patient', (SELECT COUNT(*) FROM consultation t WHERE NOT EXISTS (SELECT 1 FROM patient p WHERE p.patid = t.patid))
UNION ALL SELECT 'clinical', 'unknown_patient', (SELECT COUNT(*) FROM clinical t WHERE NOT EXISTS (SELECT 1 FROM patient p WHERE p.patid = t.patid))
UNION ALL SELECT 'therapy', 'unknown_patient', (SELECT COUNT(*) FROM therapy t WHERE NOT EXISTS (SELECT 1 FROM patient p WHERE p.patid = t.patid))
UNION ALL SELECT 'additional', 'unknown_patient', (SELECT COUNT(*) FROM additional t WHERE NOT EXISTS (SELECT 1 FROM patient p WHERE p.patid = t.patid))
UNION ALL SELECT 'patient', 'unknown_practice', (SELECT COUNT(*) FROM patient t WHERE NOT EXISTS (SELECT 1 FROM practice p WHERE p.pracid = t.patid % 100000))
UNION ALL SELECT 'clinical', 'unknown_medcode', (SELECT COUNT(*) FROM clinical t WHERE NOT EXISTS (SELECT 1 FROM medical m WHERE m.medcode = t.medcode))
UNION ALL SELECT 'therapy', 'unknown_prodcode', (SELECT COUNT(*) FROM therapy t WHERE NOT EXISTS (SELECT 1 FROM product m WHERE m.prodcode = t.prodcode))
UNION ALL SELECT 'additional', 'unknown_enttype', (SELECT COUNT(*) FROM additional t WHERE NOT EXISTS (SELECT 1 FROM entity e WHERE e.enttype = t.enttype))
UNION ALL SELECT 'additional', 'no_clinical_link', (SELECT COUNT(*) FROM additional t WHERE NOT EXISTS (SELECT 1 FROM clinical c WHERE c.patid = t.patid AND c.adid = t.adid))
