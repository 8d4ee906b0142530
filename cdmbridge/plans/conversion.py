"""One conversion of one extract: every intermediate and target table, built lazily
and at most once, in dependency order.

Maps and dictionaries come first, then visits, decoded values, the stem and what is
cut from it.  Heavier intermediates that several tables read are checkpointed (to
``spark.checkpoint.dir``) so that they are computed once and survive lost executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmbridge import settings as cfg
from cdmbridge.plans import domains, eras, people, slots, stem, supply, visits, vocabulary
from cdmbridge.operators import small_table
from cdmbridge.operators.storage import temporary_tables
from cdmbridge.sources import Sources


class Conversion:
    """All tables of one release of ``sources``.

    ``shared`` may be the conversion of the whole extract when ``sources`` holds some of its
    people: what doesn't depend on people (code maps, learned prescription lengths) is
    taken from it.
    """

    SHARED = ("read_map", "gemscript_maps", "value_concepts", "local_enttype_map", "unit_concepts",
              "ingredient_links", "learned_supply")

    def __init__(self, sources: Sources, run: cfg.Settings | None = None, shared: Conversion | None = None):
        self.src = sources
        self.spark = sources.spark
        self.cfg = run or cfg.Settings()
        if shared is not None:
            self.__dict__.update({name: getattr(shared, name) for name in self.SHARED})

    @contextmanager
    def temporary(self) -> Iterator[None]:
        """For writing tables: what they are built from is removed and forgotten at the end, but for
        what doesn't depend on people."""
        before = dict(vars(self))
        try:
            with temporary_tables(self.spark):
                yield
        finally:
            shared = {name: value for name, value in vars(self).items() if name in self.SHARED}
            vars(self).clear()
            vars(self).update(before | shared)

    # -- vocabulary -------------------------------------------------------------
    @cached_property
    def source_to_source(self) -> DataFrame:
        return vocabulary.source_to_source(self.src.concept)

    @cached_property
    def source_to_standard(self) -> DataFrame:
        return vocabulary.source_to_standard(self.src.concept, self.src.concept_relationship)

    @cached_property
    def local_to_standard(self) -> DataFrame:
        """The source-to-standard map with the site's own code map."""
        return vocabulary.source_to_standard(self.src.concept, self.src.concept_relationship,
                                             self.src.source_to_concept_map)

    def _small(self, df: DataFrame) -> DataFrame:
        return small_table(df, self.cfg.broadcast_rows)

    @cached_property
    def read_map(self) -> DataFrame:
        """Per medcode: Read code, source concept, each standard target and domain."""
        return self._small(vocabulary.code_map(self.src.medical, "medcode", "read_code", cfg.VOCAB_READ,
                                               self.source_to_source, self.source_to_standard, self.src.concept))

    @cached_property
    def gemscript_maps(self) -> dict[str, DataFrame]:
        maps = vocabulary.dated_code_map(self.src.product, "prodcode", "gemscriptcode", cfg.VOCAB_GEMSCRIPT,
                                         self.source_to_source, self.source_to_standard, self.src.concept)
        return {name: self._small(m) for name, m in maps.items()}

    @cached_property
    def value_concepts(self) -> DataFrame:
        return self._small(stem.value_concept_table(self.source_to_standard, self.src.concept))

    @cached_property
    def local_enttype_map(self) -> DataFrame:
        return self._small(stem.local_code_map(self.source_to_standard, self.src.concept, cfg.VOCAB_LOCAL_ENTTYPE))

    @cached_property
    def unit_concepts(self) -> DataFrame:
        return self._small(vocabulary.unit_concepts(self.src.concept))

    @cached_property
    def concept_ancestor(self) -> DataFrame:
        return vocabulary.concept_ancestor(self.src.concept, self.src.concept_relationship)

    @cached_property
    def ingredient_links(self) -> DataFrame:
        return self._small(vocabulary.ingredient_links(self.src.concept, self.src.concept_relationship))

    # -- mapped events ----------------------------------------------------------
    @cached_property
    def clinical_mapped(self) -> DataFrame:
        """Clinical rows with a known medcode, each with its Read code, concepts and domain."""
        return vocabulary.map_codes(self.src.clinical, self.src.medical, "medcode", "read_code", self.read_map)

    @cached_property
    def learned_supply(self) -> tuple[DataFrame, DataFrame]:
        return (self._small(supply.daysupply_decodes(self.src.therapy)),
                self._small(supply.daysupply_modes(self.src.therapy)))

    @cached_property
    def therapy_supplied(self) -> DataFrame:
        decodes, modes = self.learned_supply
        return supply.impute_days_supply(self.src.therapy, decodes, modes)

    @cached_property
    def therapy_mapped(self) -> DataFrame:
        return vocabulary.map_codes_at_date(self.therapy_supplied, "eventdate", "prodcode", self.gemscript_maps)

    # -- people and visits ------------------------------------------------------
    @cached_property
    def person(self) -> DataFrame:
        return people.person(self.src.patient)

    @cached_property
    def observation_period(self) -> DataFrame:
        return people.observation_period(self.src.patient, self.src.practice)

    @cached_property
    def detail_tuples(self) -> DataFrame:
        return visits.detail_rows(visits.event_days(self.src.clinical, self.src.therapy), self.src.consultation)

    @cached_property
    def visit_days(self) -> DataFrame:
        return visits.visit_days(visits.detail_values(self.detail_tuples))

    @cached_property
    def visit_occurrence(self) -> DataFrame:
        return visits.visit_occurrence(self.visit_days)

    @cached_property
    def visit_detail(self) -> DataFrame:
        return visits.visit_detail(visits.visit_detail_base(self.detail_tuples), self.visit_occurrence)

    # -- decoded records --------------------------------------------------------
    @cached_property
    def slot_rows(self) -> DataFrame:
        return slots.slot_rows(self.src.additional, self.src.entity, self.src.clinical)

    @cached_property
    def decoded_slots(self) -> DataFrame:
        return slots.decode(self.slot_rows, self.src.lookup, self.src.medical, self.src.product)

    @cached_property
    def additional_values(self) -> DataFrame:
        return slots.additional_values(self.decoded_slots)

    @cached_property
    def resolved_values(self) -> DataFrame:
        return stem.resolve_value_concept(self.additional_values, self.value_concepts)

    # -- stem -------------------------------------------------------------------
    @cached_property
    def stem_clinical(self) -> DataFrame:
        return stem.stem_clinical(self.src.clinical, self.read_map, self.visit_occurrence)

    @cached_property
    def stem_therapy(self) -> DataFrame:
        return stem.stem_therapy(self.therapy_mapped, self.visit_occurrence)

    @cached_property
    def stem_additional(self) -> DataFrame:
        values = slots.additional_values(self.decoded_slots, by_day=True)
        return stem.stem_additional(stem.resolve_value_concept(values, self.value_concepts), self.visit_occurrence,
                                    self.local_enttype_map, self.unit_concepts)

    @cached_property
    def stem(self) -> DataFrame:
        """The feeds are built without visits and joined to them once, united."""
        return stem.stem(self._feeds(), self.visit_occurrence)

    def _values(self) -> DataFrame:
        """The decoded values for the stem, which drops copies itself."""
        return slots.additional_values(self.decoded_slots, repeats=True)

    def _feeds(self) -> list[DataFrame]:
        return [
            stem.stem_clinical(self.src.clinical, self.read_map, None),
            stem.stem_additional(stem.resolve_value_concept(self._values(), self.value_concepts), None,
                                 self.local_enttype_map, self.unit_concepts),
            stem.stem_therapy(self.therapy_mapped, None),
        ]

    def events(self, table: str) -> DataFrame:
        """The rows of an event table without ids, repeats included.  Only the feeds' rows
        of its domains are joined to the visit days."""
        return domains.ROUTES[table](stem.stem_rows(self._feeds(), self.visit_days))

    def distinct_stem(self) -> DataFrame:
        """The stem's rows without ids: for counts, which need no order."""
        return stem.distinct_rows(self._feeds(), self.visit_days)

    def routed(self, table: str) -> DataFrame:
        """An event table with the stem's ids.  Unless the stem is there already, only this table's
        rows of it are stored."""
        rows = vars(self).get("stem")
        if rows is None:
            rows = stem.stem(self._feeds(), self.visit_occurrence, cfg.ROUTED_DOMAINS[table])
        return domains.ROUTES[table](rows)

    # -- eras -------------------------------------------------------------------
    @cached_property
    def condition_era(self) -> DataFrame:
        return eras.condition_era(self.events("condition_occurrence"))

    @cached_property
    def rolled_drugs(self) -> DataFrame:
        return vocabulary.rollup_to_ingredient(self.routed("drug_exposure"), self.ingredient_links)

    @cached_property
    def drug_era(self) -> DataFrame:
        return eras.drug_era(vocabulary.rollup_to_ingredient(self.events("drug_exposure"), self.ingredient_links))

    # -- small tables -------------------------------------------------------------
    def location(self) -> DataFrame:
        return people.location(self.src.practice)

    def care_site(self) -> DataFrame:
        return people.care_site(self.src.practice)

    def death(self) -> DataFrame:
        return people.death(self.src.patient)

    def cohort_definition(self) -> DataFrame:
        return people.cohort_definition(self.spark, self.cfg.run_date)

    def table(self, name: str) -> DataFrame:
        """A target table by name."""
        if name in domains.ROUTES:
            return self.routed(name)
        value = getattr(self, name)
        return value() if callable(value) else value


def entered_stem(conv: Conversion) -> DataFrame:
    """Stem rows without ids, repeats included, each with the entry date (``sysdate``) of the source
    row behind it; a decoded value takes the entry date of its clinical event."""
    clinical = conv.src.clinical.withColumn("_keep_entered", F.col("sysdate"))
    therapy = conv.therapy_mapped.withColumn("_keep_entered", F.col("sysdate"))
    entered_values = slots.additional_values(conv.decoded_slots, with_entry_date=True)
    values = stem.resolve_value_concept(entered_values, conv.value_concepts)
    return stem.stem_with_entry_dates([
        stem.stem_clinical(clinical, conv.read_map, None),
        stem.stem_therapy(therapy, None),
        stem.stem_additional(values, None, conv.local_enttype_map, conv.unit_concepts),
    ], conv.visit_days)
