-- Prescription lengths with fallbacks.
SELECT patid, eventdate, consid, prodcode, numdays, days_supply, end_date FROM {{therapy_supplied}}
