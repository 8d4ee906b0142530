-- Structured records with their entity description and linked clinical event.
SELECT a.patid, a.adid, a.enttype, a.data1, a.data2, a.data3, a.data4, a.data5, a.data6, a.data7,
       e.category, e.description, e.data_fields,
       e.data1 AS l1, e.data2 AS l2, e.data3 AS l3, e.data4 AS l4, e.data5 AS l5, e.data6 AS l6, e.data7 AS l7,
       e.data1_lkup AS k1, e.data2_lkup AS k2, e.data3_lkup AS k3, e.data4_lkup AS k4,
       e.data5_lkup AS k5, e.data6_lkup AS k6, e.data7_lkup AS k7,
       c.eventdate, c.constype, c.consid, c.staffid
FROM additional a JOIN entity e ON e.enttype = a.enttype
LEFT JOIN clinical c ON c.patid = a.patid AND c.adid = a.adid
