-- Prescriptions with length, end date and the concepts of their product code on that date.
WITH s2s AS {{source_to_source}}, s2std AS {{source_to_standard}},
t AS (SELECT th.*, p.gemscriptcode FROM {{therapy_supplied}} th JOIN product p ON p.prodcode = th.prodcode),
std AS (SELECT * FROM s2std WHERE source_vocabulary_id IN ('Gemscript', 'gemscript')
        AND target_standard_concept = 'S' AND target_invalid_reason IS NULL),
src AS (SELECT * FROM s2s WHERE source_vocabulary_id IN ('Gemscript', 'gemscript')),
own AS (SELECT concept_code, arg_min(domain_id, concept_id) AS domain_id FROM concept
        WHERE vocabulary_id IN ('Gemscript', 'gemscript') GROUP BY concept_code)
SELECT t.*, src.source_concept_id, std.target_concept_id AS concept_id,
       CASE WHEN std.target_concept_id IS NOT NULL AND std.target_concept_id <> 0 THEN std.target_domain_id
            ELSE COALESCE(own.domain_id, 'Observation') END AS domain_id
FROM t
LEFT JOIN std ON std.source_code = t.gemscriptcode
  AND t.eventdate BETWEEN std.source_valid_start_date AND std.source_valid_end_date
LEFT JOIN src ON src.source_code = t.gemscriptcode
  AND t.eventdate BETWEEN src.source_valid_start_date AND src.source_valid_end_date
LEFT JOIN own ON own.concept_code = t.gemscriptcode
