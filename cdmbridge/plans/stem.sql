-- Distinct union of the event feeds with dense ids in person order.
WITH u AS (SELECT DISTINCT * FROM ({{stem_clinical}} UNION ALL {{stem_additional}} UNION ALL {{stem_therapy}}))
SELECT ROW_NUMBER() OVER (ORDER BY person_id, start_date NULLS LAST, domain_id NULLS LAST, concept_id NULLS LAST,
         visit_occurrence_id NULLS LAST, provider_id NULLS LAST, start_datetime NULLS LAST,
         source_value NULLS LAST, source_concept_id NULLS LAST, type_concept_id NULLS LAST,
         operator_concept_id NULLS LAST, unit_concept_id NULLS LAST, unit_source_value NULLS LAST,
         end_date NULLS LAST, sig NULLS LAST, range_high NULLS LAST, range_low NULLS LAST,
         value_as_number NULLS LAST, value_as_concept_id NULLS LAST, value_source_value NULLS LAST,
         value_as_string NULLS LAST) AS id, *
FROM u
