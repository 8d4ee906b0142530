"""Matched controls: comparable people who were registered and alive when a case died.

People are held in cells of practice, gender and year of birth.  A cell is swept once through time:
people enter when they register and leave when they transfer out or die, and those present are kept
in order of their ids.  A case asks the five cells around its own for their lowest ids, so the
people of a practice are never paired.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CONTROLS = 4
YEARS_APART = 2
CELL = ["care_site_id", "gender_concept_id", "year_of_birth"]
_ENTER, _LEAVE, _ASK = 1, 0, 2  # in this order within a day: who leaves is gone, who enters is there


def _sweep(controls: int):
    def sweep(events: pd.DataFrame) -> pd.DataFrame:
        present: list[int] = []
        found = []
        events = events.sort_values(["day", "what", "person_id"])
        for day, what, person, years in events[["day", "what", "person_id", "years_apart"]].itertuples(index=False):
            if what == _ENTER:
                insort(present, person)
            elif what == _LEAVE:
                del present[bisect_left(present, person)]
            else:
                others = [p for p in present[:controls + 1] if p != person][:controls]
                found += [(person, other, day, years) for other in others]
        return pd.DataFrame(found, columns=["case_id", "control_id", "index_date", "years_apart"])

    return sweep


def matched_controls(person: DataFrame, death: DataFrame, patient: DataFrame, controls: int = CONTROLS,
                     years: int = YEARS_APART) -> DataFrame:
    """For each person of ``death`` up to ``controls`` others of the same practice and gender, born at
    most ``years`` years apart, registered and alive on the day of death: the nearest years of birth
    first, then the lowest ids.

    People without a registration date are never controls, and a death without a date has none.
    A person given twice counts once.
    """
    died = death.groupBy("person_id").agg(F.min("death_date").alias("death_date"))
    stays = patient.groupBy(F.col("patid").alias("person_id")).agg(F.min("crd").alias("crd"), F.min("tod").alias("tod"))
    people = person.select("person_id", *CELL).dropDuplicates(["person_id"]).join(died, "person_id", "left").join(stays, "person_id")
    until = F.least("tod", "death_date")  # skips NULLs
    there = people.filter(F.col("crd").isNotNull() & (until.isNull() | (until > F.col("crd"))))
    event = lambda day, what, apart=0: F.struct(day.alias("day"), F.lit(what).alias("what"), F.lit(apart).alias("years_apart"))
    moves = there.select("person_id", *CELL, F.inline(F.array(event(F.col("crd"), _ENTER), event(until, _LEAVE)))).filter("day is not null")
    asks = people.filter(F.col("death_date").isNotNull()).select(
        "person_id", *CELL[:2], F.col("death_date").alias("day"), F.lit(_ASK).alias("what"),
        F.explode(F.sequence(F.lit(-years), F.lit(years))).alias("apart"), "year_of_birth")
    asks = asks.select("person_id", *CELL[:2], (F.col("year_of_birth") + F.col("apart")).alias("year_of_birth"),
                       "day", "what", F.abs("apart").alias("years_apart"))
    moves = moves.join(asks.select(*CELL).distinct(), CELL, "left_semi")  # cells that nobody asks aren't swept
    found = moves.unionByName(asks).groupBy(*CELL).applyInPandas(
        _sweep(controls), "case_id bigint, control_id bigint, index_date date, years_apart int")
    best = Window.partitionBy("case_id").orderBy("years_apart", "control_id")
    ranked = found.withColumn("match_rank", F.row_number().over(best)).filter(F.col("match_rank") <= controls)
    return ranked.select("case_id", "control_id", "index_date", "match_rank")
