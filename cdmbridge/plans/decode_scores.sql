-- Questionnaire scores with scoring method and qualifier.
WITH s AS {{slot_source}}
SELECT s.patid, s.eventdate, s.constype, s.consid, s.staffid, s.enttype, s.category, s.description,
       m.text AS data, s.data1 AS value_as_number, CAST(NULL AS VARCHAR) AS value_as_string,
       CASE WHEN s.k1 = 'dd/mm/yyyy' THEN s.data1 END AS value_as_date,
       CAST(NULL AS VARCHAR) AS unit_source_value, q.text AS qualifier_source_value,
       CAST(NULL AS VARCHAR) AS read_code_description, CAST(NULL AS VARCHAR) AS gemscript_description,
       s.data_fields
FROM s LEFT JOIN lookup m ON m.lookup_type = 'SCM' AND CAST(m.code AS VARCHAR) = s.data3
LEFT JOIN lookup q ON q.lookup_type = s.k4 AND CAST(q.code AS VARCHAR) = s.data4
WHERE s.enttype = 372
