"""Writing a release: every target table into one folder, in dependency order.

* The stem is written once, partitioned by ``domain_id``; each of the seven event
  tables is then read from it, so only its own domain's files are read.
* The eras are built from the event tables read back from the release, which cuts
  the lineage of the whole conversion.
* A ledger (``_ledger``, a small Parquet table that is only ever appended to)
  records the start of each run, before any table is touched, and each finished table.  A run is complete once
  its ``_release`` row is there, and that row is written last.  A restarted run
  skips the tables its ledger already holds and rewrites the others with
  ``mode("overwrite")``, so a table stopped half-way is replaced, never appended to.
* Row counts are read back from the written tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cdmbridge.operators.storage import shuffles_removed, stored
from cdmbridge.plans import domains, eras, vocabulary
from cdmbridge.plans.conversion import Conversion
from cdmbridge.plans.stem import STEM_COLUMNS, stem_row

START_MARK = "_start"
RELEASE_MARK = "_release"
LEDGER = "_ledger"
STEM_FOLDER = "_stem"

DIMENSIONS = ["location", "care_site", "person", "death", "observation_period", "visit_detail",
              "visit_occurrence"]
EVENT_TABLES = list(domains.ROUTES)
ERA_TABLES = ["condition_era", "drug_era"]
RELEASE_TABLES = DIMENSIONS + EVENT_TABLES + ERA_TABLES + ["cohort_definition"]
# Tables that do not depend on the people converted; a release in chunks writes them once.
SHARED_TABLES = ("location", "care_site", "cohort_definition")


def ledger_rows(spark: SparkSession, out: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{out}/{LEDGER}")
    except Exception as err:  # no ledger yet: nothing was written to this folder
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def note(spark: SparkSession, out: str, run_id: str, table: str) -> None:
    row = [(run_id, table, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
    spark.createDataFrame(row, "run_id string, table_name string, finished_at timestamp").write.mode(
        "append").parquet(f"{out}/{LEDGER}")


def open_run(spark: SparkSession, out: str) -> tuple[str, set[str]]:
    """The run to continue in ``out`` and the tables it finished: the latest run when
    it has no release mark, else a new run with nothing finished."""
    ledger = ledger_rows(spark, out)
    if ledger is None:
        return uuid.uuid4().hex, set()
    latest = ledger.orderBy(F.col("finished_at").desc()).select("run_id").first()
    if latest is None:
        return uuid.uuid4().hex, set()
    run_id = latest[0]
    done = {r[0] for r in ledger.filter(F.col("run_id") == run_id).select("table_name").distinct().collect()}
    if RELEASE_MARK in done:
        return uuid.uuid4().hex, set()
    return run_id, done


def is_complete(spark: SparkSession, out: str) -> bool:
    """Whether the latest run written to ``out`` finished every table."""
    ledger = ledger_rows(spark, out)
    if ledger is None:
        return False
    latest = ledger.orderBy(F.col("finished_at").desc()).select("run_id").first()
    return latest is not None and not ledger.filter(
        (F.col("run_id") == latest[0]) & (F.col("table_name") == RELEASE_MARK)).isEmpty()


def stem_schema(spark: SparkSession) -> StructType:
    """The stem's columns as written, with the one that partitions it last."""
    rest = [c for c in STEM_COLUMNS if c != "domain_id"]
    return spark.range(0).select("id", *stem_row()).select("id", *rest, "domain_id").schema


class Release:
    """Writes the tables of ``conv`` into ``out``; ``resume`` continues an unfinished run."""

    def __init__(self, conv: Conversion, out: str, resume: bool = True,
                 tables: list[str] | None = None, id_stride: int = 1, id_offset: int = 0):
        self.conv = conv
        self.spark = conv.spark
        self.out = out.rstrip("/")
        if resume:
            self.run_id, self.done = open_run(self.spark, self.out)
        else:
            self.run_id, self.done = uuid.uuid4().hex, set()
        if not self.done:
            note(self.spark, self.out, self.run_id, START_MARK)
            self.done.add(START_MARK)
        self.tables = tables or RELEASE_TABLES
        self.id_stride = id_stride
        self.id_offset = id_offset

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def _write(self, name: str, build: Callable[[], DataFrame], partition_by: str | None = None,
               spread: bool = True) -> None:
        """Build and write a table, unless this run has finished it."""
        if name in self.done:
            return
        df = build()
        writer = (self._ids(df) if spread else df).write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        with shuffles_removed(self.spark):
            writer.parquet(self.path(name))
        self.note(name)

    def _ids(self, df: DataFrame) -> DataFrame:
        """Ids spread to ``id * stride + offset``, so that separately converted groups
        of people (chunks) never share an id; links between rows move with them."""
        if self.id_stride == 1 and self.id_offset == 0:
            return df
        for c in df.columns:
            if c.endswith("_id") and c in ID_COLUMNS:
                df = df.withColumn(c, F.col(c) * self.id_stride + self.id_offset)
        return df

    def _read(self, name: str) -> DataFrame:
        """A written table.  A partitioned table with no rows has no files to take a
        schema from, so the stem's schema is given."""
        reader = self.spark.read
        if name == STEM_FOLDER:
            reader = reader.schema(stem_schema(self.spark))
        return reader.parquet(self.path(name))

    def _visits(self) -> DataFrame:
        """The written visits with their ids as built."""
        as_built = F.expr(f"(visit_occurrence_id - {self.id_offset}) div {self.id_stride}")
        return self._read("visit_occurrence").withColumn("visit_occurrence_id", as_built)

    def run_tables_only(self) -> None:
        """Write the tables not yet finished, without marking the run complete."""
        conv = self.conv
        builders = {
            "location": conv.location, "care_site": conv.care_site, "person": lambda: conv.person,
            "death": conv.death, "observation_period": lambda: conv.observation_period,
            "visit_detail": lambda: conv.visit_detail, "visit_occurrence": lambda: conv.visit_occurrence,
            "cohort_definition": conv.cohort_definition,
        }
        with conv.temporary():
            if {"visit_detail", "visit_occurrence"} <= set(self.tables) - self.done:
                conv.detail_tuples = stored(conv.detail_tuples, "visit-details")  # both read them
            for name in DIMENSIONS + ["cohort_definition"]:
                if name in self.tables:
                    self._write(name, builders[name])
        routed = [t for t in EVENT_TABLES if t in self.tables]
        eras_wanted = [t for t in ERA_TABLES if t in self.tables]
        if any(t not in self.done for t in routed + eras_wanted):
            needed = set(routed) | ({"condition_occurrence"} if "condition_era" in eras_wanted else set()) | (
                {"drug_exposure"} if "drug_era" in eras_wanted else set())
            if any(t not in self.done for t in needed):
                # The stem is written once, with its ids as built; each table spreads them.
                with conv.temporary():
                    if "visit_occurrence" in self.done:
                        conv.visit_occurrence = self._visits()
                    self._write(STEM_FOLDER, lambda: conv.stem, partition_by="domain_id", spread=False)
            for name in EVENT_TABLES:
                if name in needed:
                    self._write(name, lambda name=name: domains.ROUTES[name](self._read(STEM_FOLDER)))
        if "condition_era" in eras_wanted:
            self._write("condition_era", lambda: eras.condition_era(self._read("condition_occurrence")))
        if "drug_era" in eras_wanted:
            self._write("drug_era", lambda: eras.drug_era(
                vocabulary.rollup_to_ingredient(self._read("drug_exposure"), conv.ingredient_links)))

    def run(self) -> None:
        """Write the tables not yet finished, then the release mark."""
        self.run_tables_only()
        self.finish()

    def note(self, name: str) -> None:
        """Record a finished table."""
        note(self.spark, self.out, self.run_id, name)
        self.done.add(name)

    def finish(self) -> None:
        if RELEASE_MARK not in self.done:
            self.note(RELEASE_MARK)


# Id columns of the release tables (keys and links between rows).
ID_COLUMNS = {
    "observation_period_id", "visit_detail_id", "preceding_visit_detail_id", "parent_visit_detail_id",
    "visit_occurrence_id", "preceding_visit_occurrence_id", "condition_occurrence_id",
    "device_exposure_id", "measurement_id", "drug_exposure_id", "procedure_occurrence_id",
    "observation_id", "specimen_id", "condition_era_id", "drug_era_id", "id",
}


def row_counts(spark: SparkSession, out: str, tables: list[str] | None = None) -> DataFrame:
    """(table_name, row_count) of each table as read back from ``out``."""
    parts = [spark.read.parquet(f"{out.rstrip('/')}/{t}").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in (tables or RELEASE_TABLES)]
    return reduce(lambda a, b: a.unionByName(b), parts)


def publish_cdm(conv: Conversion, out: str) -> DataFrame:
    """Write every release table of ``conv`` into ``out`` (a new run; earlier output is
    overwritten) and return the row counts read back."""
    Release(conv, out, resume=False).run()
    return row_counts(conv.spark, out)


def resume_publish(conv: Conversion, out: str) -> DataFrame:
    """Finish the unfinished run in ``out`` (or start one) and return the row counts."""
    Release(conv, out, resume=True).run()
    return row_counts(conv.spark, out)


def publish_by_chunks(conv: Conversion, out: str, chunks: int, resume: bool = False) -> DataFrame:
    """Convert the people of each chunk (``patid % chunks``) on their own into one
    release: each event table holds one folder per chunk, ids are spread to
    ``id * chunks + chunk`` so they stay unique, and the tables that do not depend
    on people are written once.  Code maps and prescription lengths are made once over the
    whole extract, and every chunk sees all consultations, as an event may name one of
    another person.  ``resume`` continues an unfinished run over the same extract.

    Chunks left by an earlier release with more of them are emptied.  The release as a
    whole is complete (:func:`is_complete`) once all its parts are."""
    out = out.rstrip("/")
    spark, whole = conv.spark, Release(conv, out, resume=resume)
    people_tables = [t for t in RELEASE_TABLES if t not in SHARED_TABLES]
    for chunk in range(chunks):
        if f"{chunk} of {chunks}" in whole.done:
            continue
        sources = conv.src.filtered(lambda _name, c=chunk: F.col("patid") % chunks == c, whole=("consultation",))
        part = Conversion(sources, conv.cfg, shared=conv)
        Release(part, f"{out}/chunk={chunk}", resume=resume, tables=people_tables,
                id_stride=chunks, id_offset=chunk).run()
        whole.note(f"{chunk} of {chunks}")
    Release(conv, f"{out}/shared", resume=resume, tables=list(SHARED_TABLES)).run()
    old = chunks
    while ledger_rows(spark, f"{out}/chunk={old}") is not None:
        for t in [*people_tables, STEM_FOLDER]:
            schema = stem_schema(spark) if t == STEM_FOLDER else spark.read.parquet(f"{out}/chunk=0/{t}").schema
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{out}/chunk={old}/{t}")
        old += 1
    whole.finish()
    parts = []
    for t in RELEASE_TABLES:
        if t in SHARED_TABLES:
            df = spark.read.parquet(f"{out}/shared/{t}")
        else:
            df = reduce(lambda a, b: a.unionByName(b),
                        [spark.read.parquet(f"{out}/chunk={c}/{t}") for c in range(chunks)])
        parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def release_folder(spark: SparkSession, source_folder: str, name: str) -> str:
    """A release folder for ``source_folder`` under the cluster's shared
    ``spark.checkpoint.dir``: the same source gives the same folder, so a rerun
    overwrites its own output."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    tag = hashlib.sha256(source_folder.rstrip("/").encode()).hexdigest()[:32]
    return f"{root.rstrip('/')}/releases/{name}/{tag}"


def write_table(df: DataFrame, folder: str, name: str, partition_by: str | None = None) -> DataFrame:
    """Write one table into ``folder``, replacing an earlier one, and return it as read back."""
    writer = df.write.mode("overwrite").option("compression", "zstd")
    with shuffles_removed(df.sparkSession):
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}").select(df.columns)
