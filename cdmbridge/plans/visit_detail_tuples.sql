-- Distinct (patient, day, consultation, staff, consultation type) of dated events with a known consultation.
SELECT DISTINCT e.patid, e.eventdate, e.consid, e.staffid, c.constype
FROM (SELECT patid, eventdate, consid, staffid FROM clinical WHERE eventdate IS NOT NULL
      UNION ALL
      SELECT patid, eventdate, consid, staffid FROM therapy WHERE eventdate IS NOT NULL) e
JOIN (SELECT DISTINCT consid, constype FROM consultation) c ON c.consid = e.consid
