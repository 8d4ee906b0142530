"""Cases worked out by hand, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from cdmbridge.plans import eras, people, slots, supply, visits


def day(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


PATIENT = {"accept": 1, "gender": 1, "yob": 1950, "crd": day("2000-01-01"), "deathdate": None, "tod": None, "toreason": None}
DEATHS = [  # what differs from PATIENT, whether it is a person, and the date of death
    ({}, True, None), ({"yob": 1875}, False, None), ({"gender": 3}, False, None), ({"accept": 0}, False, None),
    ({"deathdate": day("2000-01-01")}, True, "2000-01-01"), ({"deathdate": day("1999-12-31")}, False, None),
    ({"tod": day("2010-05-05"), "toreason": "1"}, True, "2010-05-05"), ({"tod": day("2010-05-05"), "toreason": "2"}, True, None),
    ({"deathdate": day("1999-12-31"), "tod": day("2010-05-05"), "toreason": "death"}, False, "1999-12-31"),
]


def test_persons_and_deaths(spark):
    rows = [((i + 1) * 100000 + 7, 1, *(PATIENT | change).values()) for i, (change, *_) in enumerate(DEATHS)]
    patient = spark.createDataFrame(rows, "patid long, mob int, accept int, gender int, yob int, crd date, deathdate date, tod date, toreason string")
    persons = {r.person_id: (r.gender_concept_id, r.care_site_id) for r in people.person(patient).collect()}
    assert persons == {row[0]: (8507, 7) for row, (_, person, _) in zip(rows, DEATHS) if person}
    deaths = {r.person_id: (r.death_date, r.death_datetime) for r in people.death(patient).collect()}
    assert {k: d for k, (d, _) in deaths.items()} == {row[0]: day(died) for row, (*_, died) in zip(rows, DEATHS) if died}
    assert deaths[700007][1] is None and deaths[500007][1] == dt.datetime(2000, 1, 1)


def test_visits_of_four_feeds(spark):
    schema = "patid long, eventdate date, consid long, staffid long"
    clinical = spark.createDataFrame([(100007, day("2020-01-01"), 1, 5), (100007, None, 1, 5), (100007, day("2020-03-01"), 99, 5)], schema)
    test = spark.createDataFrame([(100007, day("2020-01-01"), 2, 7)], schema)
    referral = spark.createDataFrame([(100007, day("2020-02-01"), 3, 5)], schema)
    consultation = spark.createDataFrame([(1, 9), (2, 10), (3, 1)], "consid long, constype int")
    tuples = visits.detail_rows(visits.event_days(clinical, clinical, test, referral), consultation)
    assert visits.visit_detail_base(tuples).count() == 3
    found = visits.visit_occurrence(visits.visit_days(visits.detail_values(tuples))).orderBy("visit_start_date").collect()
    assert [(r.visit_occurrence_id, r.provider_id, r.visit_source_value, r.preceding_visit_occurrence_id) for r in found] == [
        (1, 7, "9", None), (2, 5, "1", 1)]  # types compare as text


def _values(spark, fields: dict[int, int], given: dict[int, str], units: list[tuple]) -> list:
    """Decoded values of one record for each type of ``fields``; slot 2 is coded as a unit."""
    seven = range(1, 8)
    entity = spark.createDataFrame(
        [(t, "c", "d", n, *[f"label {i}" for i in seven], *["UNT" if i == 2 else "" for i in seven]) for t, n in fields.items()],
        "enttype int, category string, description string, data_fields int, " + ", ".join(f"data{i} string" for i in seven)
        + ", " + ", ".join(f"data{i}_lkup string" for i in seven))
    records = spark.createDataFrame([(1, t, t, *[given.get(i) for i in seven]) for t in fields],
                                    "patid long, adid long, enttype int, " + ", ".join(f"data{i} string" for i in seven))
    clinical = spark.createDataFrame([], "patid long, adid long, eventdate date, constype int, consid long, staffid long, sysdate date")
    lookup = spark.createDataFrame(units, "lookup_type string, code int, text string")
    medical = spark.createDataFrame([], "medcode int, read_code string, desc string")
    product = spark.createDataFrame([], "prodcode int, gemscriptcode string, productname string")
    return slots.additional_values(slots.decode(slots.slot_rows(records, entity, clinical), lookup, medical, product)).collect()


def test_slots_of_each_record_type(spark):
    """Slots within the record's fields are read, also without a value."""
    fields = {13: 3, 60: 2, 52: 2, 72: 3, 126: 4, 78: 7, 372: 4, 900: 7}
    rows = _values(spark, fields, {1: "5"}, [("UNT", 1, "mg")])
    assert {t: sum(r.enttype == t for r in rows) for t in fields} == {13: 3, 60: 1, 52: 2, 72: 2, 126: 3, 78: 4, 372: 2, 900: 7}
    units = {(r.enttype, r.data): r.unit_source_value for r in rows if r.unit_source_value}
    assert units == {(13, "label 1"): "kg", (60, "label 1"): "week", (52, "label 2"): "hour"}


def test_a_unit_code_with_two_texts_gives_two_values(spark):
    rows = _values(spark, {116: 2}, {1: "5", 2: "4"}, [("UNT", 4, "mg"), ("UNT", 4, "milligram"), ("UNT", 5, "g")])
    assert sorted((r.value_as_number, r.unit_source_value) for r in rows) == [("5", "mg"), ("5", "milligram")]


@pytest.mark.parametrize(("stated", "decode", "mode", "end"), [
    (28, 14, 30, "2020-01-29"), (365, 14, 30, "2020-12-31"), (366, 14, 30, "2020-01-15"), (0, None, 30, "2020-01-31"),
    (None, None, None, "2020-01-02"), (-5, 14, 30, "2019-12-27")])
def test_end_of_a_prescription(spark, stated, decode, mode, end):
    therapy = spark.createDataFrame([(day("2020-01-01"), 1, None, None, None, stated)],
                                    "eventdate date, prodcode int, dosageid string, qty double, numpacks int, numdays int")
    decodes = spark.createDataFrame([(1, "", 0.0, 0, decode)] if decode else [], "prodcode int, dosageid string, qty double, numpacks int, numdays int")
    modes = spark.createDataFrame([(1, mode)] if mode else [], "prodcode int, numdays int")
    assert [r.end_date for r in supply.impute_days_supply(therapy, decodes, modes).collect()] == [day(end)]


def test_condition_eras(spark):
    """Gaps of 30 and 31 days, equal starts, and a long occurrence over a short one."""
    spans = [("2020-01-01", None), ("2020-01-01", None), ("2020-02-01", None), ("2020-03-04", None),
             ("2020-06-01", "2020-12-01"), ("2020-06-10", "2020-06-11"), ("2020-12-20", None)]
    rows = spark.createDataFrame([(1, 5, day(a), day(b)) for a, b in spans],
                                 "person_id long, condition_concept_id int, condition_start_date date, condition_end_date date")
    found = eras.condition_era(rows).orderBy("condition_era_start_date").collect()
    assert [(str(r.condition_era_start_date), str(r.condition_era_end_date), r.condition_occurrence_count) for r in found] == [
        ("2020-01-01", "2020-02-02", 2), ("2020-03-04", "2020-03-05", 1), ("2020-06-01", "2020-12-21", 3)]


@pytest.mark.parametrize(("second", "first_ingredient"), [
    (1, [("2020-01-01", "2020-03-09", 2)]), (2, [("2020-01-01", "2020-03-09", 1), ("2020-02-10", "2020-03-09", 1)])])
def test_drug_eras(spark, second, first_ingredient):
    """One drug holds ingredient 7, the next holds 7 and 8; ``second`` is the next one's drug type."""
    rows = spark.createDataFrame([(1, 7, 1, day("2020-01-01"), day("2020-01-29")), (1, 7, second, day("2020-02-10"), day("2020-03-09")),
                                  (1, 8, second, day("2020-02-10"), day("2020-03-09"))],
                                 "person_id long, ingredient_concept_id int, drug_type_concept_id int, drug_exposure_start_date date, drug_exposure_end_date date")
    found = sorted((r.drug_concept_id, str(r.drug_era_start_date), str(r.drug_era_end_date), r.drug_exposure_count) for r in eras.drug_era(rows).collect())
    assert found == [(7, *era) for era in first_ingredient] + [(8, "2020-02-10", "2020-03-09", 1)]
