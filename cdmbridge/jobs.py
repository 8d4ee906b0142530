"""Named jobs.  Each takes a Spark session and the folder of the raw extract (one
Parquet file per source table) and returns the job's result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmbridge import settings
from cdmbridge.plans import (
    controls, domains, eras, full, incremental, labs, losses, people, publish, quality, slots, studies, supply, visits,
    vocabulary, withdrawal,
)
from cdmbridge.plans import stem as stem_plans
from cdmbridge.plans.conversion import Conversion, entered_stem
from cdmbridge.sources import Sources


def _conv(spark: SparkSession, folder: str) -> Conversion:
    return Conversion(Sources(spark, folder))


def _written(conv: Conversion, name: str, df: DataFrame) -> DataFrame:
    """The table written for this extract, replacing an earlier one, and read back."""
    return publish.write_table(df, publish.release_folder(conv.spark, conv.src.folder, "tables"), name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    conv = _conv(spark, folder)
    with conv.temporary():
        return _written(conv, name, conv.table(name))


# -- people and places ------------------------------------------------------------
def location(spark: SparkSession, folder: str) -> DataFrame:
    """One location per region code used by practices."""
    return _table(spark, folder, "location")


def care_site(spark: SparkSession, folder: str) -> DataFrame:
    """One care site per practice."""
    return _table(spark, folder, "care_site")


def person(spark: SparkSession, folder: str) -> DataFrame:
    """Research-quality patients."""
    return _table(spark, folder, "person")


def death(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded deaths and transfers out for death."""
    return _table(spark, folder, "death")


def observation_period(spark: SparkSession, folder: str) -> DataFrame:
    """One observation period per patient with a known practice."""
    return _table(spark, folder, "observation_period")


def restrict_to_persons(spark: SparkSession, folder: str) -> DataFrame:
    """The clinical events of the persons in the person table."""
    conv = _conv(spark, folder)
    return people.restrict_to_persons(conv.src.clinical, conv.person)


def provider(spark: SparkSession, folder: str) -> DataFrame:
    """Staff with the text and specialty concept of their role."""
    conv = _conv(spark, folder)
    roles = conv.src.code_list.filter(F.col("list") == "staff_role")
    local = conv.src.source_to_concept_map.filter(
        (F.col("source_vocabulary_id") == settings.VOCAB_LOCAL_ROLE) & F.col("invalid_reason").isNull())
    return _written(conv, "provider", people.provider(conv.src.staff, roles, local))


# -- vocabulary ---------------------------------------------------------------------
def source_to_source(spark: SparkSession, folder: str) -> DataFrame:
    """Every concept mapped to itself."""
    return _table(spark, folder, "source_to_source")


def source_to_standard(spark: SparkSession, folder: str) -> DataFrame:
    """Valid 'maps to' edges between valid concepts."""
    return _table(spark, folder, "source_to_standard")


def local_code_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Both code maps with the site's own code map included, told apart by ``map_name``."""
    conv = _conv(spark, folder)
    own = vocabulary.source_to_source(conv.src.concept, conv.src.source_to_concept_map)
    maps = [_written(conv, f"local_{name}", df).select(F.lit(name).alias("map_name"), "*")
            for name, df in (("source_to_source", own), ("source_to_standard", conv.local_to_standard))]
    return maps[0].unionByName(maps[1])


def map_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Clinical events with their Read code, source concept and standard concepts."""
    return _conv(spark, folder).clinical_mapped.select(
        "patid", "eventdate", "consid", "medcode", "read_code", "source_concept_id", "concept_id",
        "target_domain_id")


def assign_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Mapped clinical events with the domain that routes them."""
    return _conv(spark, folder).clinical_mapped.select(
        "patid", "eventdate", "consid", "medcode", "read_code", "source_concept_id", "concept_id", "domain_id")


def map_codes_at_date(spark: SparkSession, folder: str) -> DataFrame:
    """Prescriptions mapped through product codes valid on the prescription date."""
    conv = _conv(spark, folder)
    mapped = vocabulary.map_codes_at_date(conv.src.therapy, "eventdate", "prodcode", conv.gemscript_maps)
    return mapped.select("patid", "eventdate", "consid", "prodcode", "gemscriptcode", "source_concept_id",
                         "concept_id")


def map_result_concepts(spark: SparkSession, folder: str) -> DataFrame:
    """Operator, unit and qualifier lookup texts resolved to standard concepts."""
    conv = _conv(spark, folder)
    return vocabulary.map_result_concepts(conv.src.lookup, conv.src.concept)


def concept_ancestor(spark: SparkSession, folder: str) -> DataFrame:
    """The ancestor closure of the 'Is a' hierarchy."""
    return _conv(spark, folder).concept_ancestor


def rollup_to_ingredient(spark: SparkSession, folder: str) -> DataFrame:
    """Drug exposures fanned out to their ingredients."""
    return _conv(spark, folder).rolled_drugs


# -- visits ---------------------------------------------------------------------------
def visit_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Visit details linked to the previous detail and to the day's visit."""
    return _table(spark, folder, "visit_detail")


def visit_occurrence(spark: SparkSession, folder: str) -> DataFrame:
    """One visit per person and day."""
    return _table(spark, folder, "visit_occurrence")


# -- structured records -----------------------------------------------------------
def _slots_of(conv: Conversion, kind: str) -> DataFrame:
    return conv.decoded_slots.filter(F.col("kind") == kind)


def unpivot_slots(spark: SparkSession, folder: str) -> DataFrame:
    """One row per used value slot of each structured record."""
    conv = _conv(spark, folder)
    return conv.slot_rows.filter(F.col("kind") == "slot").select(
        "patid", "adid", "enttype", "slot", *slots.CLINICAL_COLUMNS, "category", "description", "data",
        "value", "lkup", "data_fields")


def decode_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Slot values decoded through the dictionaries named by each slot."""
    return _slots_of(_conv(spark, folder), "slot").select(
        "patid", "adid", "enttype", "slot", "eventdate", "data", "value_as_number", "value_as_string",
        "value_as_date", "read_code_description", "gemscript_description")


def impute_units(spark: SparkSession, folder: str) -> DataFrame:
    """The unit implied by the record type for its first or second slot."""
    return _slots_of(_conv(spark, folder), "slot").select("patid", "adid", "enttype", "slot", "unit_source_value")


def pair_value_units(spark: SparkSession, folder: str) -> DataFrame:
    """Value-and-unit slot pairs read as one value with its unit."""
    return _slots_of(_conv(spark, folder), "pair").select(*slots.VALUE_LAYOUT)


def decode_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Questionnaire scores with scoring method and qualifier."""
    return _slots_of(_conv(spark, folder), "score").select(*slots.VALUE_LAYOUT)


def additional_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every structured record decoded into distinct labelled values."""
    return _table(spark, folder, "additional_values")


def map_qualifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded values with standard qualifier concepts."""
    return slots.map_qualifiers(_conv(spark, folder).additional_values).select(
        "patid", "eventdate", "enttype", "data", "qualifier_source_value", "qualifier_concept_id")


def resolve_value_concept(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded values with their value concept."""
    return _conv(spark, folder).resolved_values.select(
        "patid", "eventdate", "enttype", "data", "value_as_string", "qualifier_source_value", "source_value",
        "value_as_concept_id")


# -- prescriptions ------------------------------------------------------------------
def daysupply_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's most frequent stated prescription length."""
    return supply.daysupply_modes(Sources(spark, folder).therapy)


def daysupply_decodes(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent stated length per product, dosage, quantity and packs."""
    return supply.daysupply_decodes(Sources(spark, folder).therapy)


def impute_days_supply(spark: SparkSession, folder: str) -> DataFrame:
    """Every prescription with a length and an end date."""
    return _conv(spark, folder).therapy_supplied.select(
        "patid", "eventdate", "consid", "prodcode", "numdays", "days_supply", "end_date")


def merge_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Prescriptions per patient and product merged into spans with a 30-day gap."""
    from cdmbridge.operators import merge_intervals as merge

    therapy = Sources(spark, folder).therapy
    stated = F.col("numdays").between(1, 365)
    rows = therapy.select("patid", "prodcode", F.col("eventdate").alias("start"), F.when(
        F.coalesce(stated, F.lit(False)), F.date_add("eventdate", F.col("numdays"))).otherwise(
        F.col("eventdate")).alias("end"))
    spans = merge(rows, ["patid", "prodcode"], "start", "end", 30)
    return spans.select("patid", "prodcode", "span_start", "span_end", "interval_count")


# -- laboratory results ------------------------------------------------------------
def _lab_inputs(src: Sources) -> list[DataFrame]:
    """Test records, their record types, and the dictionaries that decode them."""
    types = src.code_list.filter(F.col("list") == "test_type").select(
        F.col("code").alias("enttype"), F.col("name").alias("description"), "data_fields")
    return [_other_events(src, "test"), types, src.medical, src.lookup]


def _other_events(src: Sources, feed: str) -> DataFrame:
    return src.other_event.filter(F.col("feed") == feed)


def lab_results(spark: SparkSession, folder: str) -> DataFrame:
    """Laboratory records decoded into operator, value, unit, qualifier and range."""
    return labs.lab_results(*_lab_inputs(Sources(spark, folder)))


def decode_numeric_labs(spark: SparkSession, folder: str) -> DataFrame:
    """Laboratory records with seven or eight fields."""
    return labs.decode_numeric_labs(*_lab_inputs(Sources(spark, folder)))


def decode_qualitative_labs(spark: SparkSession, folder: str) -> DataFrame:
    """Laboratory records with four fields."""
    return labs.decode_qualitative_labs(*_lab_inputs(Sources(spark, folder)))


def lab_range_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Laboratory results flagged as below, within or above their normal range."""
    conv = _conv(spark, folder)
    return labs.range_flags(labs.decode_labs(*_lab_inputs(conv.src)),
                            vocabulary.standard_targets(conv.local_to_standard, settings.VOCAB_LOCAL_TEST))


def stem_lab(spark: SparkSession, folder: str) -> DataFrame:
    """Laboratory results on visit days as stem rows, with the concepts of the site's own
    test codes."""
    conv = _conv(spark, folder)
    local = stem_plans.local_code_map(conv.local_to_standard, conv.src.concept, settings.VOCAB_LOCAL_TEST)
    concepts = vocabulary.map_result_concepts(conv.src.lookup, conv.src.concept)
    return stem_plans.stem_lab(labs.lab_results(*_lab_inputs(conv.src)), conv.visit_occurrence, local, concepts,
                               conv.src.concept)


# -- stem and routed tables ----------------------------------------------------------
def stem_clinical(spark: SparkSession, folder: str) -> DataFrame:
    """Clinical events on visit days as stem rows."""
    return _conv(spark, folder).stem_clinical


def stem_referral(spark: SparkSession, folder: str) -> DataFrame:
    """Referrals on visit days as stem rows."""
    conv = _conv(spark, folder)
    return stem_plans.stem_referral(_other_events(conv.src, "referral"), conv.read_map, conv.visit_occurrence)


def stem_immunisation(spark: SparkSession, folder: str) -> DataFrame:
    """Immunisations on visit days as stem rows."""
    conv = _conv(spark, folder)
    return stem_plans.stem_immunisation(_other_events(conv.src, "immunisation"), conv.read_map, conv.visit_occurrence)


def stem_additional(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded additional values on visit days as stem rows."""
    return _conv(spark, folder).stem_additional


def stem_therapy(spark: SparkSession, folder: str) -> DataFrame:
    """Prescriptions on visit days as stem rows."""
    return _conv(spark, folder).stem_therapy


def stem(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct union of all event feeds with dense ids, written once, and the seven
    event tables written from it."""
    conv = _conv(spark, folder)
    out = publish.release_folder(spark, folder, "tables")
    with conv.temporary():
        written = publish.write_table(conv.stem, out, "stem", partition_by="domain_id")
    for name, route in domains.ROUTES.items():
        publish.write_table(route(written), out, name)
    return written


def condition_occurrence(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "condition_occurrence")


def device_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "device_exposure")


def measurement(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "measurement")


def drug_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "drug_exposure")


def procedure_occurrence(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "procedure_occurrence")


def observation(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "observation")


def specimen(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "specimen")


def condition_era(spark: SparkSession, folder: str) -> DataFrame:
    """Condition eras with a 30-day gap."""
    return _table(spark, folder, "condition_era")


def drug_era(spark: SparkSession, folder: str) -> DataFrame:
    """Drug eras per ingredient with a 30-day gap."""
    return _table(spark, folder, "drug_era")


# -- release record --------------------------------------------------------------------
def cdm_source(spark: SparkSession, folder: str) -> DataFrame:
    """The release record, with the version of the whole vocabulary."""
    conv = _conv(spark, folder)
    versions = conv.src.code_list.filter(F.col("list") == "vocabulary").select(
        F.col("name").alias("vocabulary_id"), F.col("version").alias("vocabulary_version"))
    return people.cdm_source(spark, versions, conv.cfg.release, conv.cfg.run_date)


# -- checks and reports ------------------------------------------------------------------
def source_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing each basic check of the raw extract, per source table."""
    return quality.source_checks(Sources(spark, folder))


def events_outside_observation(spark: SparkSession, folder: str) -> DataFrame:
    """Dated clinical and therapy rows outside their patient's observation period."""
    conv = _conv(spark, folder)
    return quality.events_outside_observation(conv.src.clinical, conv.src.therapy, conv.observation_period)


def unmapped_source_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Read and Gemscript codes in use that reach no standard concept."""
    conv = _conv(spark, folder)
    return quality.unmapped_source_codes(conv.src, conv.source_to_standard)


def mapping_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of clinical and therapy rows and codes that map to a standard concept."""
    conv = _conv(spark, folder)
    return quality.mapping_coverage(conv.src, conv.source_to_standard)


def approx_persons_per_concept(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct persons per condition concept."""
    return quality.approx_persons_per_concept(_conv(spark, folder).events("condition_occurrence"))


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile of the values of each measurement concept."""
    return quality.approx_value_quantiles(domains.ROUTES["measurement"](_conv(spark, folder).distinct_stem()))


def conversion_losses(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every row of the event feeds, the lost ones kept in the table ``lost_rows``."""
    src = Sources(spark, folder)
    return losses.conversion_losses(src, _lab_inputs(src)[1], publish.release_folder(spark, folder, "tables"))


# -- studies -------------------------------------------------------------------------------
def matched_controls(spark: SparkSession, folder: str) -> DataFrame:
    """Up to four living people of like age, gender and practice for each person who died."""
    conv = _conv(spark, folder)
    return controls.matched_controls(conv.person, conv.death(), conv.src.patient)


def incidence_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """How often each condition newly occurs, per calendar year and gender."""
    conv = _conv(spark, folder)
    followed = studies.follow_up(conv.person, conv.src.patient, conv.src.practice)
    return studies.incidence_by_year(conv.person, followed, conv.events("condition_occurrence"))


def sequence_symmetry(spark: SparkSession, folder: str) -> DataFrame:
    """Whether conditions first appear after or before the first use of each drug ingredient."""
    conv = _conv(spark, folder)
    rolled = vocabulary.rollup_to_ingredient(conv.events("drug_exposure"), conv.ingredient_links)
    return studies.sequence_symmetry(rolled, conv.events("condition_occurrence"))


def therapy_adherence(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the year after starting a drug ingredient each person's prescriptions covered."""
    conv = _conv(spark, folder)
    exposures = domains.ROUTES["drug_exposure"](conv.distinct_stem())
    return studies.therapy_adherence(vocabulary.rollup_to_ingredient(exposures, conv.ingredient_links), conv.src.patient)


def concept_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records and people of every concept in the event tables, alone and with all descendants."""
    conv = _conv(spark, folder)
    routed = [d for names in settings.ROUTED_DOMAINS.values() for d in names]
    return studies.concept_counts(conv.distinct_stem().filter(F.col("domain_id").isin(routed)), conv.concept_ancestor)


# -- releases ------------------------------------------------------------------------------
def publish_cdm(spark: SparkSession, folder: str) -> DataFrame:
    """Write every release table (into a folder under ``spark.checkpoint.dir`` named for
    the extract) and return the row counts read back from it."""
    return publish.publish_cdm(_conv(spark, folder), publish.release_folder(spark, folder, "full"))


def publish_by_chunks(spark: SparkSession, folder: str, chunks: int = 4) -> DataFrame:
    """The release built one chunk of people (``patid % chunks``) at a time."""
    return publish.publish_by_chunks(_conv(spark, folder), publish.release_folder(spark, folder, "chunked"),
                                     chunks)


def full_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """The complete release: all six event feeds, staff and the site's own codes."""
    return full.publish(full.FullConversion(Sources(spark, folder)), publish.release_folder(spark, folder, "complete"))


def withdraw_persons(spark: SparkSession, folder: str) -> DataFrame:
    """A published release without the patients whose number within the practice is a multiple of 20."""
    out = publish.release_folder(spark, folder, "withdrawn")
    publish.publish_cdm(_conv(spark, folder), out)
    listed = Sources(spark, folder).patient.filter(F.floor(F.col("patid") / 100000) % 20 == 0)
    return withdrawal.withdraw_persons(spark, out, listed.select(F.col("patid").alias("person_id")))


# -- incremental tables -----------------------------------------------------------------------
ENTRY_CUTOFF = "2020-12-31"


def visit_occurrence_upsert(spark: SparkSession, folder: str, cutoff: str = ENTRY_CUTOFF) -> DataFrame:
    """Visits loaded from events entered up to ``cutoff``, then upserted with the events
    entered later: days already present keep their ids and take the new maxima."""
    src = Sources(spark, folder)
    out = publish.release_folder(spark, folder, "visit_upsert")
    entered = F.col("sysdate") <= F.lit(cutoff).cast("date")
    early = [src.clinical.filter(entered), src.therapy.filter(entered)]
    late = [src.clinical.filter(~entered), src.therapy.filter(~entered)]
    incremental.load_visits(visits.day_maxima(early, src.consultation), out)
    incremental.merge_visits(spark, out, visits.day_maxima(late, src.consultation))
    return incremental.read_visits(spark, out)


def condition_era_incremental(spark: SparkSession, folder: str, cutoff: str = ENTRY_CUTOFF) -> DataFrame:
    """Condition eras built from occurrences entered up to ``cutoff``, then extended
    with those entered later, rebuilding only the eras they touch.  An occurrence that was
    entered twice is in both, which changes no era."""
    conv = _conv(spark, folder)
    out = publish.release_folder(spark, folder, "condition_era_incremental")
    rows = entered_stem(conv).filter(F.col("domain_id").isin(*settings.ROUTED_DOMAINS["condition_occurrence"]))
    occurrences = rows.select(
        "person_id", F.col("concept_id").alias("condition_concept_id"),
        F.col("start_date").alias("condition_start_date"), F.col("end_date").alias("condition_end_date"),
        "entered").checkpoint()
    early = F.col("entered") <= F.lit(cutoff).cast("date")
    incremental.load_condition_eras(eras.condition_intervals(occurrences.filter(early)), out)
    incremental.merge_condition_eras(spark, out, eras.condition_intervals(occurrences.filter(~early)))
    return incremental.read_condition_eras(spark, out)


def additional_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded structured records of the persons in the person table, dated, with
    qualifier concepts and day-based visit keys, sorted by patient."""
    conv = _conv(spark, folder)
    return slots.additional_extract(conv.decoded_slots, conv.src.consultation, conv.person)
