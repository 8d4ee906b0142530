-- Value slots read with the unit of the next slot.
WITH s AS {{slot_source}}, d AS {{decode_dictionary}},
p AS (SELECT s.*, l1 AS data, data1 AS value, k1 AS lkup, data2 AS uval, k2 AS ulk FROM s WHERE enttype IN (72, 116, 78)
      UNION ALL
      SELECT s.*, l3, data3, k3, data4, k4 FROM s WHERE enttype IN (126, 78)
      UNION ALL
      SELECT s.*, l5, data5, k5, data6, k6 FROM s WHERE enttype = 78)
SELECT p.patid, p.eventdate, p.constype, p.consid, p.staffid, p.enttype, p.category, p.description, p.data,
       CASE WHEN p.lkup IN ('Medical Dictionary', 'Product Dictionary') THEN NULL ELSE p.value END AS value_as_number,
       d.t AS value_as_string, CASE WHEN p.lkup = 'dd/mm/yyyy' THEN p.value END AS value_as_date,
       u.text AS unit_source_value, CAST(NULL AS VARCHAR) AS qualifier_source_value,
       d.rd AS read_code_description, d.gd AS gemscript_description, p.data_fields
FROM p LEFT JOIN d ON d.lk = p.lkup AND d.k = p.value
LEFT JOIN lookup u ON u.lookup_type = p.ulk AND CAST(u.code AS VARCHAR) = p.uval
