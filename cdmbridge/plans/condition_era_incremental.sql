-- Eras kept up to date by merging later occurrences: the condition eras without ids.
SELECT person_id, condition_concept_id, condition_era_start_date, condition_era_end_date, condition_occurrence_count
FROM {{condition_era}}
