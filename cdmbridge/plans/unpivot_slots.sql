-- One row per used single slot.
WITH s AS {{slot_source}}
SELECT patid, adid, enttype, 1 AS slot, eventdate, constype, consid, staffid, category, description, l1 AS data, data1 AS value, k1 AS lkup, data_fields
FROM s WHERE data_fields >= 1 AND enttype NOT IN (72, 116, 372, 78)
UNION ALL
SELECT patid, adid, enttype, 2, eventdate, constype, consid, staffid, category, description, l2, data2, k2, data_fields
FROM s WHERE data_fields >= 2 AND enttype NOT IN (72, 116, 78, 60, 119, 120)
UNION ALL
SELECT patid, adid, enttype, 3, eventdate, constype, consid, staffid, category, description, l3, data3, k3, data_fields
FROM s WHERE data_fields >= 3 AND enttype NOT IN (372, 78, 126)
UNION ALL
SELECT patid, adid, enttype, 4, eventdate, constype, consid, staffid, category, description, l4, data4, k4, data_fields
FROM s WHERE data_fields >= 4 AND enttype NOT IN (372, 78, 126)
UNION ALL
SELECT patid, adid, enttype, 5, eventdate, constype, consid, staffid, category, description, l5, data5, k5, data_fields
FROM s WHERE data_fields >= 5 AND enttype <> 78
UNION ALL
SELECT patid, adid, enttype, 6, eventdate, constype, consid, staffid, category, description, l6, data6, k6, data_fields
FROM s WHERE data_fields >= 6 AND enttype <> 78
UNION ALL
SELECT patid, adid, enttype, 7, eventdate, constype, consid, staffid, category, description, l7, data7, k7, data_fields
FROM s WHERE data_fields >= 7
