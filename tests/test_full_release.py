"""The complete release, what gets lost on the way, and people withdrawn from a release."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cdmbridge import jobs, settings
from cdmbridge.plans import full, labs, losses, publish, vocabulary
from cdmbridge.sources import Sources
from compare import duckdb_rows


def _counts(df) -> dict[str, int]:
    return {r.table_name: r.row_count for r in df.collect()}


@pytest.fixture(scope="module")
def release(spark, small_dir) -> tuple[str, dict[str, int]]:
    out = tempfile.mkdtemp(prefix="complete-")
    return out, _counts(full.publish(full.FullConversion(Sources(spark, small_dir)), out))


def test_holds_all_tables_and_nothing_else(release):
    out, counts = release
    assert set(counts) == set(full.TABLES) and len(counts) == 21 and all(counts.values())
    assert {name for name in os.listdir(out) if not name.startswith(".")} == {*full.TABLES, publish.LEDGER}


def test_a_stopped_run_is_finished(spark, small_dir, release):
    """The rerun makes only what is missing and gives the same rows."""
    _, counts = release
    out = tempfile.mkdtemp(prefix="complete-resumed-")
    first = [s for s in full.STEPS if s.name in ("source_to_source", "person", "detail_tuples", "visit_occurrence")]
    run = publish.Release(full.FullConversion(Sources(spark, small_dir)), out, resume=False)
    for step in first:
        if step.released:
            publish.write_table(step.build(run.conv), out, step.name)
            run.note(step.name)
    assert not publish.is_complete(spark, out)
    before = os.listdir(f"{out}/visit_occurrence")
    assert _counts(full.publish(full.FullConversion(Sources(spark, small_dir)), out, resume=True)) == counts
    assert publish.is_complete(spark, out) and os.listdir(f"{out}/visit_occurrence") == before


def test_further_feeds_reach_the_release(spark, small_dir, release):
    out, _ = release
    visits = spark.read.parquet(f"{out}/visit_occurrence")
    _, days = duckdb_rows(small_dir, """
        with events as (select patid, eventdate, consid from clinical union all select patid, eventdate, consid from therapy
                        union all select patid, eventdate, consid from other_event)
        select distinct patid, eventdate from events where eventdate is not null and consid in (select consid from consultation)""")
    assert visits.count() == len(days)
    events = [spark.read.parquet(f"{out}/{t}") for t in publish.EVENT_TABLES]
    kinds = {}
    for df, name in zip(events, publish.EVENT_TABLES):
        column = next(c for c in df.columns if c.endswith("_type_concept_id"))
        for kind, n in df.groupBy(column).count().collect():
            kinds[kind] = kinds.get(kind, 0) + n
    conv = full.FullConversion(Sources(spark, small_dir))
    rows = conv.flagged_labs.join(visits.select(F.col("person_id").alias("patid"), F.col("visit_start_date").alias("eventdate")),
                                  ["patid", "eventdate"])
    assert 0 < kinds[settings.TYPE_LAB] <= rows.count()
    assert kinds[settings.TYPE_REFERRAL] > 0
    lab = spark.read.parquet(f"{out}/measurement").filter(F.col("measurement_type_concept_id") == settings.TYPE_LAB)
    assert not lab.filter("value_as_number is not null and measurement_source_value is not null and unit_concept_id is not null").isEmpty()


def test_provider_has_a_row_for_each_match(spark, small_dir, release):
    _, want = duckdb_rows(small_dir, """
        select s.staffid, r.name, m.target_concept_id from staff s join code_list r on r.list = 'staff_role' and r.code = s.role
        join source_to_concept_map m on m.source_code = cast(s.role as varchar)""")
    got = spark.read.parquet(f"{release[0]}/provider").select("provider_id", "specialty_source_value", "specialty_concept_id")
    assert sorted(map(tuple, got.collect())) == sorted(want.elements())


def test_lowest_source_concept_of_a_day(spark):
    ranges = spark.createDataFrame([(1, 9, "2000-01-01", "2010-12-31"), (1, 5, "2005-01-01", "2006-12-31"), (1, 7, "2006-06-01", "2020-12-31"),
                                    (2, 3, "2001-01-01", "2000-01-01"), (3, 4, None, None)], "code int, id int, _from string, _to string")
    ranges = ranges.withColumn("_from", F.to_date("_from")).withColumn("_to", F.to_date("_to"))
    got = vocabulary.lowest_at_date(ranges, "code", "id").select("code", "id", F.col("_from").cast("string"), F.col("_to").cast("string"))
    assert sorted(map(tuple, got.collect())) == [
        (1, 5, "2005-01-01", "2006-05-31"), (1, 5, "2006-06-01", "2006-12-31"), (1, 7, "2007-01-01", "2010-12-31"),
        (1, 7, "2011-01-01", "2020-12-31"), (1, 9, "2000-01-01", "2004-12-31")]


@pytest.mark.parametrize("extract", ["small_dir", "odd_dir"])
def test_every_row_is_accounted_for(spark, request, extract):
    folder = request.getfixturevalue(extract)
    got = jobs.conversion_losses(spark, folder).collect()
    _, want = duckdb_rows(folder, """
        select 'clinical' as feed, count(*) from clinical union all select 'therapy', count(*) from therapy
        union all select feed, count(*) from other_event group by feed""")
    totals = {}
    for r in got:
        totals[r.feed] = totals.get(r.feed, 0) + r.row_count
    assert totals == {feed: n for feed, n in want}
    assert len(got) == 21 and all(r.person_count <= r.row_count for r in got)
    lost = spark.read.parquet(f"{publish.release_folder(spark, folder, 'tables')}/lost_rows")
    by_outcome = {(r.feed, r.outcome): r["count"] for r in lost.groupBy("feed", "outcome").count().collect()}
    assert by_outcome == {(r.feed, r.outcome): r.row_count for r in got if r.outcome != losses.CONVERTED and r.row_count}


def test_undecoded_records_are_those_without_a_result(spark, odd_dir):
    src = Sources(spark, odd_dir)
    _, types, medical, lookup = jobs._lab_inputs(src)
    tests = src.other_event.filter("feed = 'test'").join(medical.select("medcode").distinct(), "medcode", "left_semi").withColumn(
        "staffid", F.monotonically_increasing_id())
    tests = tests.checkpoint()
    decoded = labs.decode_labs(tests, types, medical, lookup).select("staffid").distinct()
    flagged = labs.with_decodable(tests, types, lookup, "ok").filter("ok").select("staffid")
    assert sorted(decoded.collect()) == sorted(flagged.collect()) != []
