"""Constants of the conversion: concept ids, code tables and slot rules.

Values that fix the meaning of the output are kept here, as plain data, so that every
job reads the same definitions.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Type concepts written into the event tables.
TYPE_EHR_RECORD = 32827          # clinical and immunisation events, visits and details
TYPE_REFERRAL = 32842            # referral events
TYPE_LAB = 32856                 # laboratory results
TYPE_ADDITIONAL = 32851          # decoded structured records
TYPE_PRESCRIPTION = 32838        # prescriptions
TYPE_DEATH = 32815               # death records
TYPE_PERIOD = 32880              # observation periods
PLACE_OF_SERVICE_PRACTICE = 8977  # care sites are general practices

# Gender codes of the extract to gender concepts.
GENDER_MALE = 8507
GENDER_FEMALE = 8532

# Region codes of practices and their names (the fixed list of thirteen regions).
REGION_NAMES = {
    1: "North East",
    2: "North West",
    3: "Yorkshire & The Humber",
    4: "East Midlands",
    5: "West Midlands",
    6: "East of England",
    7: "South West",
    8: "South Central",
    9: "London",
    10: "South East Coast",
    11: "Northern Ireland",
    12: "Scotland",
    13: "Wales",
}
REGION_UNKNOWN = "Missing"

# Qualifier texts of decoded values and their standard qualifier concepts.
QUALIFIER_CONCEPTS = {
    "Not applicable": 45882470,
    "Abnormal": 45878745,
    "Absent": 45884086,
    "High": 45876384,
    "Low": 45881666,
    "Negative": 45878583,
    "Normal": 45884153,
    "Positive": 45884084,
    "Present": 45879438,
    "Trace": 45881796,
    "Unknown": 45877986,
    "Very high": 45879181,
    "Very low": 45879182,
}

# Vocabularies of the source codes.
VOCAB_READ = "Read"
VOCAB_GEMSCRIPT = ("Gemscript", "gemscript")
VOCAB_LOCAL_ENTTYPE = "LOCAL_ADD_ENTTYPE"
VOCAB_LOCAL_TEST = "LOCAL_TEST_ENTTYPE"
VOCAB_LOCAL_ROLE = "LOCAL_ROLE"
VOCAB_UCUM = "UCUM"
DOMAIN_OPERATOR = "Meas Value Operator"
DOMAIN_VALUE = "Meas Value"
DOMAIN_DEFAULT = "Observation"

# Names of how an entity slot is coded (entity.dataN_lkup).
LKUP_MEDICAL = "Medical Dictionary"
LKUP_PRODUCT = "Product Dictionary"
LKUP_DATE = "dd/mm/yyyy"
LKUP_SCORING = "SCM"
LOOKUP_OPERATOR, LOOKUP_UNIT, LOOKUP_QUALIFIER = 56, 83, 85

# Slot rules of structured records.  A single slot i is read unless the record type
# is listed for it; value/unit pairs and the score record are read instead.
SLOT_EXCLUDED_TYPES = {
    1: (72, 116, 372, 78),
    2: (72, 116, 78, 60, 119, 120),
    3: (372, 78, 126),
    4: (372, 78, 126),
    5: (78,),
    6: (78,),
    7: (),
}
# Value slot, unit slot and the record types read as such a pair.
SLOT_PAIRS = ((1, 2, (72, 116, 78)), (3, 4, (126, 78)), (5, 6, (78,)))
SCORE_TYPE = 372
# Fixed units implied by the record type for its first or second slot.
IMPLIED_UNITS = {
    1: {13: "kg", 488: "kg", 476: "cm", 14: "m", 60: "week", 61: "week", 119: "week", 120: "week"},
    2: {52: "hour", 69: "week", 150: "day"},
}

# Prescription lengths: stated lengths outside 1..MAX_DAYS are not trusted.
MAX_DAYS_SUPPLY = 365
ERA_GAP_DAYS = 30

# Release record.
CDM_VERSION = "v5.3"
COHORT_DEFINITION_ID = 224
COHORT_DEFINITION_NAME = "HES Patients"

# Domains routed to the clinical tables.
ROUTED_DOMAINS = {
    "condition_occurrence": ("Condition", "Condition Status"),
    "device_exposure": ("Device",),
    "measurement": ("Measurement",),
    "drug_exposure": ("Drug",),
    "procedure_occurrence": ("Procedure",),
    "observation": ("Observation",),
    "specimen": ("Specimen",),
}


@dataclass(frozen=True)
class ReleaseTexts:
    """Descriptive texts of a release record, always supplied by the caller."""

    cdm_source_name: str = "Primary care extract"
    cdm_source_abbreviation: str = "PCE"
    cdm_holder: str = "Data owner"
    source_description: str = "Primary care records converted to the OMOP CDM"
    source_documentation_reference: str = ""
    cdm_etl_reference: str = "cdmbridge"


@dataclass(frozen=True)
class Settings:
    """Run settings.

    ``run_date`` stands in for today's date in release records so that reruns are
    reproducible.  ``broadcast_rows`` bounds the lookup tables derived from the
    dictionaries (code maps) that are broadcast to the event joins.
    """

    run_date: _dt.date = field(default_factory=_dt.date.today)
    release: ReleaseTexts = field(default_factory=ReleaseTexts)
    broadcast_rows: int = 2_000_000
