-- Single slots decoded, with implied units, in the decoded-value layout plus record and slot.
WITH s AS {{unpivot_slots}}, d AS {{decode_dictionary}}
SELECT s.patid, s.adid, s.slot, s.eventdate, s.constype, s.consid, s.staffid, s.enttype, s.category,
       s.description, s.data,
       CASE WHEN s.lkup IN ('Medical Dictionary', 'Product Dictionary') THEN NULL ELSE s.value END AS value_as_number,
       d.t AS value_as_string,
       CASE WHEN s.lkup = 'dd/mm/yyyy' THEN s.value END AS value_as_date,
       CASE WHEN s.slot = 1 AND s.enttype IN (13, 488) THEN 'kg'
            WHEN s.slot = 1 AND s.enttype = 476 THEN 'cm'
            WHEN s.slot = 1 AND s.enttype = 14 THEN 'm'
            WHEN s.slot = 1 AND s.enttype IN (60, 61, 119, 120) THEN 'week'
            WHEN s.slot = 2 AND s.enttype = 52 THEN 'hour'
            WHEN s.slot = 2 AND s.enttype = 69 THEN 'week'
            WHEN s.slot = 2 AND s.enttype = 150 THEN 'day' END AS unit_source_value,
       CAST(NULL AS VARCHAR) AS qualifier_source_value,
       d.rd AS read_code_description, d.gd AS gemscript_description, s.data_fields
FROM s LEFT JOIN d ON d.lk = s.lkup AND d.k = s.value
