-- Clinical events with Read code, source concept, each standard target and routing domain.
WITH s2s AS {{source_to_source}}, s2std AS {{source_to_standard}},
src AS (SELECT source_code, MIN(source_concept_id) AS source_concept_id FROM s2s
        WHERE source_vocabulary_id = 'Read' GROUP BY source_code),
std AS (SELECT source_code, target_concept_id, target_domain_id FROM s2std
        WHERE source_vocabulary_id = 'Read' AND target_standard_concept = 'S'
          AND target_invalid_reason IS NULL),
own AS (SELECT concept_code, arg_min(domain_id, concept_id) AS domain_id FROM concept
        WHERE vocabulary_id = 'Read' GROUP BY concept_code)
SELECT c.patid, c.eventdate, c.consid, c.staffid, c.sysdate, c.medcode, m.read_code, src.source_concept_id,
       std.target_concept_id AS concept_id, std.target_domain_id,
       CASE WHEN std.target_concept_id IS NOT NULL AND std.target_concept_id <> 0 THEN std.target_domain_id
            ELSE COALESCE(own.domain_id, 'Observation') END AS domain_id
FROM clinical c JOIN medical m ON m.medcode = c.medcode
LEFT JOIN src ON src.source_code = m.read_code
LEFT JOIN std ON std.source_code = m.read_code
LEFT JOIN own ON own.concept_code = m.read_code
