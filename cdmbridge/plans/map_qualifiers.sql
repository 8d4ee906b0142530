-- Decoded values with standard qualifier concepts.
SELECT patid, eventdate, enttype, data, qualifier_source_value,
       CASE qualifier_source_value
         WHEN 'Not applicable' THEN 45882470 WHEN 'Abnormal' THEN 45878745 WHEN 'Absent' THEN 45884086
         WHEN 'High' THEN 45876384 WHEN 'Low' THEN 45881666 WHEN 'Negative' THEN 45878583
         WHEN 'Normal' THEN 45884153 WHEN 'Positive' THEN 45884084 WHEN 'Present' THEN 45879438
         WHEN 'Trace' THEN 45881796 WHEN 'Unknown' THEN 45877986 WHEN 'Very high' THEN 45879181
         WHEN 'Very low' THEN 45879182 END AS qualifier_concept_id
FROM {{additional_values}}
