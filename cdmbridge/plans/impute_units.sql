-- Units implied by record type and slot.
SELECT patid, adid, enttype, slot, unit_source_value FROM {{decoded_single_slots}}
