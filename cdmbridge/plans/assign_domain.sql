-- Mapped clinical events with their routing domain.
SELECT patid, eventdate, consid, medcode, read_code, source_concept_id, concept_id, domain_id
FROM {{clinical_coded}}
