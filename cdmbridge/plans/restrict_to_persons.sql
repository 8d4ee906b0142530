-- Clinical events of the persons of the person table.
SELECT c.* FROM clinical c WHERE c.patid IN (SELECT person_id FROM {{person}})
