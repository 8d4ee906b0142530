"""The complete release: all six event feeds, staff, and the site's own code map.

A release is a list of steps.  Each names what it reads; what isn't part of the release is
stored once, in a folder of this run, and removed after its last reader.  A run that was stopped
can be resumed: finished tables are read back, and only what the others need is made again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmbridge import settings as cfg
from cdmbridge.operators.storage import remove
from cdmbridge.plans import domains, eras, labs, people, publish as releases, stem, visits, vocabulary
from cdmbridge.plans.conversion import Conversion


class FullConversion(Conversion):
    """A conversion that also reads referrals, immunisations, laboratory records, staff and the
    site's own code map."""

    @cached_property
    def source_to_source(self) -> DataFrame:
        return vocabulary.source_to_source(self.src.concept, self.src.source_to_concept_map)

    @cached_property
    def source_to_standard(self) -> DataFrame:
        return self.local_to_standard

    @cached_property
    def gemscript_maps(self) -> dict[str, DataFrame]:
        """Of several source concepts of a product code, the lowest valid on a day counts."""
        maps = vocabulary.dated_code_map(self.src.product, "prodcode", "gemscriptcode", cfg.VOCAB_GEMSCRIPT,
                                         self.source_to_source, self.source_to_standard, self.src.concept)
        maps["sources"] = vocabulary.lowest_at_date(maps["sources"], "prodcode", "source_concept_id")
        return {name: self._small(m) for name, m in maps.items()}

    @cached_property
    def detail_tuples(self) -> DataFrame:
        feeds = visits.event_days(self.src.clinical, self.src.therapy, self.src.other_event)
        return visits.detail_rows(feeds, self.src.consultation)

    def _other(self, feed: str) -> DataFrame:
        return self.src.other_event.filter(F.col("feed") == feed)

    @cached_property
    def flagged_labs(self) -> DataFrame:
        """Laboratory results as numbers, with their standard concepts."""
        types = self.src.code_list.filter(F.col("list") == "test_type").select(
            F.col("code").alias("enttype"), F.col("name").alias("description"), "data_fields")
        decoded = labs.decode_labs(self._other("test"), types, self.src.medical, self.src.lookup)
        return labs.range_flags(decoded, vocabulary.standard_targets(self.source_to_standard, cfg.VOCAB_LOCAL_TEST))

    def _values(self) -> DataFrame:
        return self.additional_values

    def _feeds(self) -> list[DataFrame]:
        return [
            *super()._feeds(),
            stem.stem_referral(self._other("referral"), self.read_map, None),
            stem.stem_immunisation(self._other("immunisation"), self.read_map, None),
            stem.stem_flagged_labs(self.flagged_labs, self.src.concept),
        ]

    def provider(self) -> DataFrame:
        roles = self.src.code_list.filter(F.col("list") == "staff_role")
        return people.provider_matches(self.src.staff, roles, self.src.source_to_concept_map)

    def cdm_source(self) -> DataFrame:
        versions = self.src.code_list.filter(F.col("list") == "vocabulary").select(
            F.col("name").alias("vocabulary_id"), F.col("version").alias("vocabulary_version"))
        return people.cdm_source(self.spark, versions, self.cfg.release, self.cfg.run_date)


@dataclass(frozen=True)
class Step:
    """A table to write.  Later steps find it, as read back, under its name in the conversion."""

    name: str
    build: Callable[[FullConversion], DataFrame]
    reads: tuple[str, ...] = ()
    released: bool = True
    partition_by: str | None = None


MAPS = ("source_to_source", "source_to_standard")
STEPS = [
    Step("source_to_source", lambda c: c.source_to_source),
    Step("source_to_standard", lambda c: c.source_to_standard),
    Step("location", lambda c: c.location()),
    Step("care_site", lambda c: c.care_site()),
    Step("provider", lambda c: c.provider()),
    Step("person", lambda c: c.person),
    Step("death", lambda c: c.death()),
    Step("observation_period", lambda c: c.observation_period),
    Step("detail_tuples", lambda c: c.detail_tuples, released=False),
    Step("visit_occurrence", lambda c: c.visit_occurrence, ("detail_tuples",)),
    Step("visit_detail", lambda c: c.visit_detail, ("detail_tuples", "visit_occurrence")),
    Step("flagged_labs", lambda c: c.flagged_labs, MAPS, released=False),
    Step("additional_values", lambda c: c.additional_values, released=False),
    Step("stem", lambda c: c.stem, (*MAPS, "visit_occurrence", "flagged_labs", "additional_values"), released=False,
         partition_by="domain_id"),
    *[Step(name, lambda c, route=route: route(c.stem), ("stem",)) for name, route in domains.ROUTES.items()],
    Step("condition_era", lambda c: eras.condition_era(c.condition_occurrence), ("condition_occurrence",)),
    Step("drug_era", lambda c: eras.drug_era(vocabulary.rollup_to_ingredient(c.drug_exposure, c.ingredient_links)), ("drug_exposure",)),
    Step("cohort_definition", lambda c: c.cohort_definition()),
    Step("cdm_source", lambda c: c.cdm_source()),
]
TABLES = [step.name for step in STEPS if step.released]


def publish(conv: FullConversion, out: str, resume: bool = False, steps: list[Step] = STEPS) -> DataFrame:
    """Write the release into ``out`` and return the row count of each table, as read back.

    A new run replaces the tables of an earlier one; ``resume`` goes on with an unfinished run.
    The release counts as complete once its last table is there.
    """
    spark, work = conv.spark, f"{out}/_work-{uuid.uuid4().hex}"
    run = releases.Release(conv, out, resume=resume)
    wanted = {step.name for step in steps if step.released and step.name not in run.done}
    for step in reversed(steps):
        if step.name in wanted:
            wanted |= {s.name for s in steps if s.name in step.reads and not s.released}
    unread = {step.name: {s.name for s in steps if s.name in wanted and step.name in s.reads} for step in steps}
    for step in steps:
        folder = out if step.released else work
        if step.name in wanted:
            with conv.temporary():
                table = releases.write_table(step.build(conv), folder, step.name, step.partition_by)
            setattr(conv, step.name, table)
            if step.released:
                run.note(step.name)
        elif step.released:
            setattr(conv, step.name, spark.read.parquet(f"{out}/{step.name}"))
        for done in steps:
            unread[done.name].discard(step.name)
            if not done.released and done.name in step.reads and done.name in wanted and not unread[done.name]:
                remove(spark, f"{work}/{done.name}")
    if any(not step.released and step.name in wanted for step in steps):
        remove(spark, work)
    run.finish()
    return releases.row_counts(spark, out, [step.name for step in steps if step.released])
