"""Readers for the raw extract.

Every table is read with its declared schema, so that a changed or missing column is
caught at the scan and the Parquet reader can prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TYPES = {"bigint": LongType(), "int": IntegerType(), "date": DateType(),
          "string": StringType(), "double": DoubleType()}


def _schema(columns: str) -> StructType:
    """A schema from ``"name type, name type, ..."`` with the simple types used here."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


SOURCE_SCHEMAS: dict[str, StructType] = {
    "practice": _schema("pracid bigint, region int, lcd date, uts date"),
    "patient": _schema(
        "patid bigint, gender int, yob int, mob int, marital int, frd date, crd date, "
        "regstat int, reggap int, tod date, toreason string, deathdate date, accept int"
    ),
    "consultation": _schema(
        "patid bigint, eventdate date, sysdate date, constype int, consid bigint, "
        "staffid bigint, duration int"
    ),
    "clinical": _schema(
        "patid bigint, eventdate date, sysdate date, constype int, consid bigint, "
        "medcode int, staffid bigint, episode int, enttype int, adid bigint"
    ),
    "therapy": _schema(
        "patid bigint, eventdate date, sysdate date, consid bigint, prodcode int, "
        "staffid bigint, dosageid string, bnfcode int, qty double, numdays int, "
        "numpacks int, packtype int, issueseq int"
    ),
    "additional": _schema(
        "patid bigint, enttype int, adid bigint, data1 string, data2 string, data3 string, "
        "data4 string, data5 string, data6 string, data7 string"
    ),
    "medical": _schema("medcode int, read_code string, desc string"),
    "product": _schema(
        "prodcode int, gemscriptcode string, productname string, drugsubstance string, "
        "strength string, formulation string, route string"
    ),
    "entity": _schema(
        "enttype int, description string, filetype string, category string, data_fields int, "
        + ", ".join(f"data{i} string, data{i}_lkup string" for i in range(1, 8))
    ),
    "lookup": _schema("lookup_type_id int, lookup_type string, code int, text string"),
    "concept": _schema(
        "concept_id int, concept_name string, domain_id string, vocabulary_id string, "
        "concept_class_id string, standard_concept string, concept_code string, "
        "valid_start_date date, valid_end_date date, invalid_reason string"
    ),
    "concept_relationship": _schema(
        "concept_id_1 int, concept_id_2 int, relationship_id string, valid_start_date date, "
        "valid_end_date date, invalid_reason string"
    ),
    "staff": _schema("staffid bigint, gender int, role int"),
    "other_event": _schema(
        "feed string, patid bigint, eventdate date, sysdate date, constype int, consid bigint, medcode int, "
        "staffid bigint, episode int, enttype int, adid bigint, reftype int, "
        + ", ".join(f"data{i} string" for i in range(1, 9))
    ),
    "code_list": _schema("list string, code int, name string, data_fields int, version string"),
    "source_to_concept_map": _schema(
        "source_code string, source_concept_id int, source_vocabulary_id string, "
        "source_code_description string, target_concept_id int, target_vocabulary_id string, "
        "valid_start_date date, valid_end_date date, invalid_reason string"
    ),
}

# Tables whose rows belong to one patient; a cohort or chunk restricts these.
PATIENT_KEYED = ("patient", "consultation", "clinical", "therapy", "additional", "other_event")


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Sources:
    """The raw extract of one folder, read lazily and at most once per table.

    ``overrides`` replaces tables by DataFrames, which is how a cohort or chunk of
    people is converted with the same code as the whole extract.
    """

    def __init__(self, spark: SparkSession, folder: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._tables: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_source(self.spark, self.folder, name)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def restricted(self, persons: DataFrame) -> "Sources":
        """The same extract limited to the patients in ``persons`` (column ``patid``)."""
        keep = persons.select("patid").distinct()
        overrides = dict(self._tables)
        for name in PATIENT_KEYED:
            overrides[name] = self[name].join(keep, "patid", "left_semi")
        return Sources(self.spark, self.folder, overrides)

    def filtered(self, condition_by_table, whole: tuple[str, ...] = ()) -> "Sources":
        """The same extract with a row filter applied to each patient-keyed table but
        those in ``whole``."""
        overrides = dict(self._tables)
        for name in set(PATIENT_KEYED) - set(whole):
            overrides[name] = self[name].filter(condition_by_table(name))
        return Sources(self.spark, self.folder, overrides)
