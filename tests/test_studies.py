"""Studies and flagged laboratory results on small rows made up here, with results worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from cdmbridge.plans import labs, studies

D = dt.date


def test_incidence_matches_a_count_of_every_day(spark):
    rng = random.Random(4)
    people = [(i, rng.choice([8507, 8532])) for i in range(30)]
    start = {i: D(2018, 1, 1) + dt.timedelta(rng.randint(0, 700)) for i, _ in people}
    end = {i: start[i] + dt.timedelta(rng.randint(-50, 900)) for i, _ in people}
    rows = [(rng.randint(0, 34), rng.choice([1, 1, 2, None]), D(2017, 6, 1) + dt.timedelta(rng.randint(0, 1500))) for _ in range(60)]
    rows += rows[:5] + [(99, 3, D(2019, 1, 1))]  # repeats, and people who aren't in the person table
    person = spark.createDataFrame(people, "person_id long, gender_concept_id int")
    followed = spark.createDataFrame([(i, g, start[i], end[i]) for i, g in people], "person_id long, gender_concept_id int, start date, end date")
    occurrences = spark.createDataFrame(rows, "person_id long, condition_concept_id int, condition_start_date date")
    got = {tuple(r)[:5]: r.rate for r in studies.incidence_by_year(person, followed, occurrences).collect()}

    first = {}
    for p, c, day in rows:
        if c is not None and p < 30:
            first[c, p] = min(day, first.get((c, p), day))
    days, cases = Counter(), Counter()
    for c in {c for c, _ in first}:
        for p, g in people:
            for n in range((end[p] - start[p]).days + 1):
                day = start[p] + dt.timedelta(n)
                if day <= first.get((c, p), day):
                    days[c, day.year, g] += 1
                    cases[c, day.year, g] += day == first.get((c, p))
    assert set(got) == {(*k, cases[k], n) for k, n in days.items()}
    for key, rate in got.items():
        assert rate == pytest.approx(key[3] / (key[4] / 365.25) * 1000)


def test_follow_up_ends_with_the_first_known_date(spark):
    person = spark.createDataFrame([(100007, 8507), (200007, 8532), (300009, 8532)], "person_id long, gender_concept_id int")
    patient = spark.createDataFrame([(100007, D(2000, 1, 1), None, None), (200007, D(2001, 1, 1), D(2005, 1, 1), D(2004, 1, 1)), (300009, D(2000, 1, 1), None, None)],
                                    "patid long, crd date, tod date, deathdate date")
    practice = spark.createDataFrame([(7, D(2010, 1, 1))], "pracid long, lcd date")
    assert sorted(map(tuple, studies.follow_up(person, patient, practice).collect())) == [
        (100007, 8507, D(2000, 1, 1), D(2010, 1, 1)), (200007, 8532, D(2001, 1, 1), D(2004, 1, 1))]


def test_sequence_symmetry(spark):
    drugs = spark.createDataFrame([(1, 10, D(2020, 1, 1)), (1, 10, D(2020, 6, 1)), (2, 10, D(2020, 3, 1)), (3, 10, D(2020, 3, 1)), (4, 10, D(2018, 1, 1)), (5, 11, D(2020, 1, 2))],
                                  "person_id long, ingredient_concept_id int, drug_exposure_start_date date")
    conditions = spark.createDataFrame([(1, 5, D(2020, 2, 1)), (2, 5, D(2020, 2, 1)), (3, 5, D(2020, 3, 1)), (4, 5, D(2020, 1, 1)), (5, 5, D(2020, 1, 3)), (1, None, D(2020, 1, 5))],
                                       "person_id long, condition_concept_id int, condition_start_date date")
    assert sorted(map(tuple, studies.sequence_symmetry(drugs, conditions).collect())) == [(10, 5, 1, 1, 1.0), (11, 5, 1, 0, None)]


def test_flagged_laboratory_results(spark):
    """Operator 3 is '=', unit 1 mmol/L, qualifier 1 High; 0 is not entered."""
    slots = ", ".join(f"data{i} string" for i in range(1, 9))
    day = D(2020, 1, 1)
    records = [(1, 7, "3", " 6.1", "1", "1", "3.0", "5.0"), (2, 284, "0", "12", "0", "0", None, None), (3, 7, "3", "6.1", None, "1", "3.0", "5.0"),
               (4, 4, "1", "2", "8", None, None, None), (5, 5, "3", "1", "1", "1", "0", "2"), (6, 7, "3", "n/a", "1", "0", "3.0", "5.0"), (7, 7, "0", "4", "1", "0", "3", "5")]
    test = spark.createDataFrame([(p, day, 1, 9, e, 50, *d, None, None) for p, e, *d in records] * 2,
                                 f"patid long, eventdate date, consid long, staffid long, enttype int, medcode int, {slots}")
    types = spark.createDataFrame([(7, "a", 7), (284, "b", 8), (4, "c", 4), (5, "d", 5)], "enttype int, description string, data_fields int")
    medical = spark.createDataFrame([(50, "R50", "x")], "medcode int, read_code string, desc string")
    lookup = spark.createDataFrame([(56, 0, "none"), (56, 3, "="), (83, 0, "none"), (83, 1, "mmol/L"), (85, 0, "none"), (85, 1, "High")], "lookup_type_id int, code int, text string")
    targets = spark.createDataFrame([("7-a", 77)], "source_code string, target_concept_id int")
    rows = labs.range_flags(labs.decode_labs(test, types, medical, lookup), targets).orderBy("patid").collect()
    number = lambda x: None if x is None else float(x)
    assert [(r.patid, r.concept_id, r.operator, number(r.value), r.unit, r.qualifier, number(r.range_low), number(r.range_high), r.flag) for r in rows] == [
        (1, 77, "=", 6.1, "mmol/L", "High", 3.0, 5.0, "high"), (2, None, "", 12.0, "week", "", None, None, None),
        (4, None, "", None, "", "High", 2.0, 8.0, None), (6, 77, "=", None, "mmol/L", "", 3.0, 5.0, None), (7, 77, "", 4.0, "mmol/L", "", 3.0, 5.0, "normal")]


def test_adherence_matches_a_walk_through_the_days(spark):
    rng = random.Random(11)
    rows = [(rng.randint(0, 12), rng.choice([1, 2]), D(2019, 1, 1) + dt.timedelta(rng.randint(0, 500)), rng.randint(-2, 60)) for _ in range(150)]
    left = {i: (rng.choice([None, D(2019, 1, 1) + dt.timedelta(rng.randint(0, 700))]), rng.choice([None, D(2019, 9, 1)])) for i in range(10)}
    rolled = spark.createDataFrame([(p, c, s, s + dt.timedelta(n)) for p, c, s, n in rows] + [(1, 1, None, None)],
                                   "person_id long, ingredient_concept_id int, drug_exposure_start_date date, drug_exposure_end_date date")
    patient = spark.createDataFrame([(i, *ends) for i, ends in left.items()], "patid long, tod date, deathdate date")
    want = set()
    for key in {(p, c) for p, c, _, n in rows if n > 0}:
        own = sorted((s, n) for p, c, s, n in rows if (p, c) == key and n > 0)
        end = min([own[0][0] + dt.timedelta(364), *[d for d in left.get(key[0], ()) if d]])
        covered, free = set(), own[0][0]
        for start, n in own:
            free = max(free, start)
            covered |= {free + dt.timedelta(i) for i in range(n)}
            free += dt.timedelta(n)
        if end >= own[0][0]:
            want.add((*key, own[0][0], (end - own[0][0]).days + 1, sum(d <= end for d in covered)))
    got = studies.therapy_adherence(rolled, patient).collect()
    assert {tuple(r)[:5] for r in got} == want and len(got) == len(want) > 10
    assert all(r.adherence == r.days_covered / r.days_followed for r in got)


def test_a_person_counts_once_for_a_concept_above(spark):
    """Concept 1 stands above 2 and 3, and 4 has no place in the hierarchy."""
    rows = spark.createDataFrame([(7, 2), (7, 2), (7, 3), (8, 3), (8, 1), (9, 4), (9, 0), (9, None)], "person_id long, concept_id int")
    ancestors = spark.createDataFrame([(1, 2), (1, 3), (1, 1), (2, 2), (3, 3), (5, 5)], "ancestor_concept_id int, descendant_concept_id int")
    assert {tuple(r) for r in studies.concept_counts(rows, ancestors).collect()} == {
        (1, 1, 1, 5, 2), (2, 2, 1, 2, 1), (3, 2, 2, 2, 2), (4, 1, 1, 1, 1)}


def test_records_are_read_once_for_all_concepts(spark):
    rows = spark.range(9).selectExpr("id AS person_id", "CAST(id % 3 AS int) AS concept_id")
    ancestors = spark.createDataFrame([(1, 2), (1, 1)], "ancestor_concept_id int, descendant_concept_id int")
    plan = studies.concept_counts(rows, ancestors)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Range (") == 1
