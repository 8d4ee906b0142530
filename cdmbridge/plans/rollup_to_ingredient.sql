-- Drug exposures fanned out to their ingredient ancestors.
WITH ca AS {{concept_ancestor}},
ing AS (SELECT concept_id FROM concept WHERE standard_concept = 'S' AND domain_id = 'Drug'
        AND concept_class_id = 'Ingredient')
SELECT d.drug_exposure_id, d.person_id, d.drug_concept_id, ca.ancestor_concept_id AS ingredient_concept_id,
       d.drug_type_concept_id, d.drug_exposure_start_date,
       COALESCE(d.drug_exposure_end_date, d.drug_exposure_start_date + CAST(d.days_supply AS INTEGER),
                d.drug_exposure_start_date + 1) AS drug_exposure_end_date
FROM {{drug_exposure}} d
JOIN ca ON ca.descendant_concept_id = d.drug_concept_id
JOIN ing ON ing.concept_id = ca.ancestor_concept_id
