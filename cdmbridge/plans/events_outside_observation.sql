-- Dated events outside their patient's observation period.
WITH op AS {{observation_period}},
ev AS (
  SELECT 'clinical' AS feed, patid, eventdate FROM clinical WHERE eventdate IS NOT NULL
  UNION ALL
  SELECT 'therapy', patid, eventdate FROM therapy WHERE eventdate IS NOT NULL)
SELECT feed, COUNT(*) AS rows_dated,
       COUNT(*) FILTER (WHERE op.person_id IS NULL) AS rows_without_period,
       COUNT(*) FILTER (WHERE ev.eventdate < op.observation_period_start_date) AS rows_before,
       COUNT(*) FILTER (WHERE ev.eventdate > op.observation_period_end_date) AS rows_after
FROM ev LEFT JOIN op ON ev.patid = op.person_id
GROUP BY feed
