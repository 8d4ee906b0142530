-- Clinical events with Read code, source concept and each standard target.
SELECT patid, eventdate, consid, medcode, read_code, source_concept_id, concept_id, target_domain_id
FROM {{clinical_coded}}
