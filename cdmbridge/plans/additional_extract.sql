-- Decoded structured records of accepted persons: dated rows, consultation type from the consultation
-- table, '' for an absent unit, qualifier or score label, day-based visit keys, qualifier concepts.
WITH u AS (
  SELECT patid, eventdate, consid, staffid, enttype, category, description, data, value_as_number,
         value_as_string, value_as_date, unit_source_value, qualifier_source_value, 'slot' AS kind
  FROM {{decoded_single_slots}}
  UNION ALL
  SELECT patid, eventdate, consid, staffid, enttype, category, description, data, value_as_number,
         value_as_string, value_as_date, unit_source_value, qualifier_source_value, 'pair' FROM {{pair_value_units}}
  UNION ALL
  SELECT patid, eventdate, consid, staffid, enttype, category, description, data, value_as_number,
         value_as_string, value_as_date, unit_source_value, qualifier_source_value, 'score' FROM {{decode_scores}}),
k AS (SELECT DISTINCT patid, consid, constype FROM consultation),
v AS (
  SELECT DISTINCT u.patid, u.eventdate, u.consid, u.staffid, u.value_as_string, u.value_as_number, u.value_as_date,
         COALESCE(u.unit_source_value, '') AS unit_source_value,
         right(CAST(u.patid AS VARCHAR), 5) AS care_site_id, k.constype,
         CAST(u.patid AS VARCHAR) || strftime(u.eventdate, '%Y%m%d') AS visit_occurrence_id,
         COALESCE(u.qualifier_source_value, '') AS qualifier_source_value,
         CASE WHEN u.kind = 'score' THEN COALESCE(u.data, '') ELSE u.data END AS data,
         COALESCE(CAST(u.enttype AS VARCHAR), '') || '-' || COALESCE(u.category, '') || '-'
           || COALESCE(u.description, '') || '-' || COALESCE(u.data, '') AS source_value
  FROM u LEFT JOIN k ON k.patid = u.patid AND k.consid = u.consid
  WHERE u.eventdate IS NOT NULL AND u.patid IN (SELECT person_id FROM {{person}}))
SELECT patid, eventdate, staffid, value_as_string, value_as_number, value_as_date, unit_source_value, care_site_id,
       constype, visit_occurrence_id, qualifier_source_value,
       CASE qualifier_source_value
         WHEN 'Not applicable' THEN 45882470 WHEN 'Abnormal' THEN 45878745 WHEN 'Absent' THEN 45884086
         WHEN 'High' THEN 45876384 WHEN 'Low' THEN 45881666 WHEN 'Negative' THEN 45878583
         WHEN 'Normal' THEN 45884153 WHEN 'Positive' THEN 45884084 WHEN 'Present' THEN 45879438
         WHEN 'Trace' THEN 45881796 WHEN 'Unknown' THEN 45877986 WHEN 'Very high' THEN 45879181
         WHEN 'Very low' THEN 45879182 END AS qualifier_concept_id,
       data, source_value
FROM v
