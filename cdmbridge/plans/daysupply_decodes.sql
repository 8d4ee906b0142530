-- Most frequent stated length per product, dosage, quantity and packs.
WITH k AS (SELECT prodcode, COALESCE(dosageid, '') AS dosageid,
                  CASE WHEN qty IS NULL OR qty < 0 THEN 0.0 ELSE qty END AS qty,
                  COALESCE(numpacks, 0) AS numpacks, numdays
           FROM therapy WHERE numdays BETWEEN 1 AND 365),
c AS (SELECT prodcode, dosageid, qty, numpacks, numdays, COUNT(*) AS n FROM k GROUP BY ALL)
SELECT prodcode, dosageid, qty, numpacks, numdays FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY prodcode, dosageid, qty, numpacks ORDER BY n DESC, numdays) AS rn FROM c)
WHERE rn = 1
