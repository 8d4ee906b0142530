-- Prescriptions mapped through codes valid on the prescription date.
SELECT patid, eventdate, consid, prodcode, gemscriptcode, source_concept_id, concept_id FROM {{therapy_coded}}
