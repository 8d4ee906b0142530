"""Measures over a converted extract: how often conditions newly occur, whether they first
appear after or before the first use of a drug, how well prescriptions cover the time after
a drug's first use, and how many records and people each concept has.

For most of them only the first date of each person and concept matters, so occurrences are reduced
to it first (Spark combines them map-side).  What follows is bounded by the number of concepts
a person has, however many events there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdmbridge.functions import practice_of

YEAR_DAYS = 365.25


def first_dates(rows: DataFrame, concept: str, date: str) -> DataFrame:
    """(person_id, ``concept``, first): the first ``date`` of each person with the concept.
    Rows without a concept or date drop."""
    known = rows.filter(F.col(concept).isNotNull() & F.col(date).isNotNull())
    return known.groupBy("person_id", concept).agg(F.min(date).alias("first"))


def _days_by_year(spans: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, year and the days of that year in the spans (start, end), ends included."""
    years = spans.filter(F.col("start") <= F.col("end")).select(
        *keys, "start", "end", F.explode(F.sequence(F.year("start"), F.year("end"))).alias("year"))
    first = F.make_date("year", F.lit(1), F.lit(1))
    last = F.make_date("year", F.lit(12), F.lit(31))
    days = F.date_diff(F.least("end", last), F.greatest("start", first)) + 1
    return years.select(*keys, "year", days.cast("bigint").alias("days"))


def follow_up(person: DataFrame, patient: DataFrame, practice: DataFrame) -> DataFrame:
    """(person_id, gender_concept_id, start, end): from current registration to the first of
    transfer out, death and the practice's last collection.  People without a practice drop."""
    dates = patient.select(F.col("patid").alias("person_id"), "crd", "tod", "deathdate")
    sites = practice.select(F.col("pracid").alias("_practice"), "lcd")
    return (person.select("person_id", "gender_concept_id").join(dates, "person_id")
            .join(sites, practice_of("person_id") == F.col("_practice"))
            .select("person_id", "gender_concept_id", F.col("crd").alias("start"),
                    F.least("tod", "deathdate", "lcd").alias("end")))


def incidence_by_year(person: DataFrame, followed: DataFrame, condition_occurrence: DataFrame) -> DataFrame:
    """New cases, days at risk and cases per 1000 person-years, for each condition, calendar
    year and gender.

    A person is at risk of a condition on the days they are followed (``followed``, from
    :func:`follow_up`) up to their first date with it.  Most people never have it, so the
    days of all people are summed once, and those after a first date are taken off again:
    no row is made for a person and a condition they don't have.
    """
    condition = "condition_concept_id"
    keys = [condition, "year", "gender_concept_id"]
    first = first_dates(condition_occurrence, condition, "condition_start_date").join(
        person.select("person_id"), "person_id", "left_semi")
    cases = first.join(followed, "person_id")

    all_days = _days_by_year(followed, ["gender_concept_id"]).groupBy("year", "gender_concept_id").agg(F.sum("days").alias("days"))
    # One array with an entry per year and gender, given to every condition.
    table = all_days.agg(F.collect_list(F.struct("year", "gender_concept_id", "days")).alias("t")).scalar()
    everyone = (first.select(condition).distinct().withColumn("t", table).select(condition, F.explode("t").alias("t"))
                .select(condition, "t.year", "t.gender_concept_id", "t.days", F.lit(0).alias("cases")))
    after = cases.select(condition, "gender_concept_id", F.greatest("start", F.date_add("first", 1)).alias("start"), "end")
    lost = _days_by_year(after, [condition, "gender_concept_id"]).select(*keys, (-F.col("days")).alias("days"), F.lit(0).alias("cases"))
    new = cases.filter(F.col("first").between(F.col("start"), F.col("end"))).select(
        condition, F.year("first").alias("year"), "gender_concept_id", F.lit(0).cast("bigint").alias("days"), F.lit(1).alias("cases"))

    total = everyone.unionByName(lost).unionByName(new).groupBy(*keys).agg(
        F.sum("cases").cast("bigint").alias("new_cases"), F.sum("days").alias("person_days"))
    return total.filter(F.col("person_days") > 0).select(
        *keys, "new_cases", "person_days", (F.col("new_cases") * (1000 * YEAR_DAYS) / F.col("person_days")).alias("rate"))


def sequence_symmetry(rolled: DataFrame, condition_occurrence: DataFrame, within_days: int = 365) -> DataFrame:
    """For each drug ingredient and condition: the people whose first use of the drug came
    before their first date with the condition, those where it came after, and the ratio.

    ``rolled`` holds drug exposures by ingredient.  First dates that are equal or more than
    ``within_days`` apart don't count.
    """
    drugs = first_dates(rolled, "ingredient_concept_id", "drug_exposure_start_date").withColumnRenamed("first", "_drug")
    conditions = first_dates(condition_occurrence, "condition_concept_id", "condition_start_date").withColumnRenamed("first", "_condition")
    apart = F.date_diff("_condition", "_drug")
    both = drugs.join(conditions, "person_id").filter((apart != 0) & (F.abs(apart) <= within_days))
    counts = both.groupBy("ingredient_concept_id", "condition_concept_id").agg(
        F.count_if(apart > 0).alias("drug_first"), F.count_if(apart < 0).alias("condition_first"))
    return counts.withColumn("ratio", F.when(F.col("condition_first") > 0, F.col("drug_first") / F.col("condition_first")))


def therapy_adherence(rolled: DataFrame, patient: DataFrame, follow_days: int = 365) -> DataFrame:
    """For each person and drug ingredient: the share of the first ``follow_days`` days that
    prescriptions cover.

    ``rolled`` holds drug exposures by ingredient.  What an early refill leaves unused is carried
    over: each supply begins when those before it have run out.  Exposures that supply no days
    don't count.  Follow-up ends early with a transfer out or death, and people who aren't in
    ``patient`` are followed to the end.  Exposures are summed by day first, so a key has at most
    one row for each day.
    """
    keys = ["person_id", "ingredient_concept_id"]
    start, days = F.col("drug_exposure_start_date"), F.date_diff("drug_exposure_end_date", "drug_exposure_start_date")
    supplies = rolled.filter(days > 0).groupBy(*keys, start.alias("start")).agg(F.sum(days).alias("days"))
    ends = patient.select(F.col("patid").alias("person_id"), F.least("tod", "deathdate").alias("left"))
    # Supply i runs out at total(i) + max(start(j) - total(j - 1)) over all j up to i.
    key = Window.partitionBy(*keys)
    so_far = key.orderBy("start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = supplies.join(ends, "person_id", "left").select(
        *keys, "days", "left", F.unix_date("start").alias("start"), F.min("start").over(key).alias("first_date"),
        F.sum("days").over(so_far).alias("total"))
    runs = runs.select("*", (F.col("total") + F.max(F.col("start") + F.col("days") - F.col("total")).over(so_far)).alias("out"))
    last = F.unix_date(F.least(F.date_add("first_date", follow_days - 1), "left"))
    covered = F.greatest(F.lit(0), F.least(F.col("out"), last + 1) - (F.col("out") - F.col("days")))
    found = runs.groupBy(*keys, "first_date").agg((F.first(last) - F.unix_date("first_date") + 1).cast("int").alias("days_followed"),
                                                  F.sum(covered).cast("int").alias("days_covered"))
    return found.filter(F.col("days_followed") > 0).withColumn("adherence", F.col("days_covered") / F.col("days_followed"))


def concept_counts(rows: DataFrame, ancestors: DataFrame) -> DataFrame:
    """For each concept: its records and people, alone and together with all its descendants.

    ``rows`` (person_id, concept_id) are records; those without a concept don't count.  They
    are counted by person and concept before they meet the ``ancestors``, and a person who has
    several descendants of a concept counts once.
    """
    used = rows.filter(F.col("concept_id") != 0).groupBy("concept_id", "person_id").agg(F.count(F.lit(1)).alias("total"))
    above = ancestors.filter("descendant_concept_id != ancestor_concept_id").groupBy(
        F.col("descendant_concept_id").alias("concept_id")).agg(F.collect_set("ancestor_concept_id").alias("above"))
    # The records are read once: each count goes to its own concept and to those above it.
    counted = F.explode(F.concat(F.array("concept_id"), F.coalesce("above", F.array().cast("array<int>"))))
    shared = used.join(above, "concept_id", "left").select(
        F.col("concept_id").alias("_own"), "person_id", "total", counted.alias("concept_id"))
    people = shared.groupBy("concept_id", "person_id").agg(
        F.sum(F.when(F.col("concept_id") == F.col("_own"), F.col("total")).otherwise(0)).alias("own"),
        F.sum("total").alias("total"))
    return people.groupBy("concept_id").agg(
        F.sum("own").alias("record_count"), F.count(F.when(F.col("own") > 0, F.col("person_id"))).alias("person_count"),
        F.sum("total").alias("total_record_count"), F.count("person_id").alias("total_person_count"))
