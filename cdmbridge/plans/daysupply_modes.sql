-- Most frequent stated length per product; ties to the shortest.
WITH c AS (SELECT prodcode, numdays, COUNT(*) AS n FROM therapy WHERE numdays BETWEEN 1 AND 365 GROUP BY prodcode, numdays)
SELECT prodcode, numdays FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY prodcode ORDER BY n DESC, numdays) AS rn FROM c) WHERE rn = 1
