-- Every prescription with its length in days and end date.
WITH dec AS {{daysupply_decodes}}, md AS {{daysupply_modes}},
t AS (SELECT *, COALESCE(dosageid, '') AS k_d, CASE WHEN qty IS NULL OR qty < 0 THEN 0.0 ELSE qty END AS k_q,
             COALESCE(numpacks, 0) AS k_n FROM therapy),
s AS (SELECT t.*, CAST(COALESCE(CASE WHEN t.numdays IS NOT NULL AND t.numdays <> 0 AND t.numdays <= 365
                                     THEN t.numdays END, dec.numdays, md.numdays, 1) AS INTEGER) AS days_supply
      FROM t LEFT JOIN dec ON dec.prodcode = t.prodcode AND dec.dosageid = t.k_d AND dec.qty = t.k_q
                           AND dec.numpacks = t.k_n
      LEFT JOIN md ON md.prodcode = t.prodcode)
SELECT s.* EXCLUDE (k_d, k_q, k_n), s.eventdate + s.days_supply AS end_date FROM s
