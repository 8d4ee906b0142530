-- Single slots decoded through their dictionaries.
SELECT patid, adid, enttype, slot, eventdate, data, value_as_number, value_as_string, value_as_date,
       read_code_description, gemscript_description
FROM {{decoded_single_slots}}
