-- Prescriptions per patient and product merged into spans, 30-day gap.
WITH r AS (SELECT patid, prodcode, eventdate AS s,
                  CASE WHEN numdays BETWEEN 1 AND 365 THEN eventdate + numdays ELSE eventdate END AS e
           FROM therapy WHERE patid IS NOT NULL AND prodcode IS NOT NULL AND eventdate IS NOT NULL),
m AS (SELECT *, MAX(e) OVER (PARTITION BY patid, prodcode ORDER BY s, e
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM r),
f AS (SELECT *, SUM(CASE WHEN pe IS NULL OR s > pe + 30 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY patid, prodcode ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS grp FROM m)
SELECT patid, prodcode, MIN(s) AS span_start, MAX(e) AS span_end, COUNT(*) AS interval_count
FROM f GROUP BY patid, prodcode, grp
