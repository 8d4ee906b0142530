"""Streams on landing folders built here (rows made up for the test): late rows,
repeated rows and a restart between two landings give the same visits as the batch
computation over all rows."""

from __future__ import annotations

import datetime as dt
import tempfile

from cdmbridge.plans import visits
from cdmbridge.sources.tables import SOURCE_SCHEMAS
from cdmbridge.streaming import events

D = dt.date(2020, 1, 1)


def _clinical(spark, rows):
    full = [(p, d, d, 1, c, 100, s, 0, 0, 0) for p, d, c, s in rows]
    cols = "patid long, eventdate date, sysdate date, constype int, consid long, medcode int, staffid long, " \
           "episode int, enttype int, adid long"
    df = spark.createDataFrame(full, cols)
    return df.select(*[df[f.name].cast(f.dataType) for f in SOURCE_SCHEMAS["clinical"].fields])


def _therapy(spark, rows):
    df = spark.createDataFrame([(p, d, d, c, 7, s) for p, d, c, s in rows],
                               "patid long, eventdate date, sysdate date, consid long, prodcode int, staffid long")
    return spark.createDataFrame([], SOURCE_SCHEMAS["therapy"]).unionByName(df, allowMissingColumns=True)


def test_visits_from_streams_with_restart(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    consultation = spark.createDataFrame([(1, 10, 3), (1, 11, 5), (2, 20, 4)], "patid long, consid long, constype int")
    first = [(1, D, 10, 100001), (2, D, 20, 200002)]
    late = [(1, D, 11, 300001), (1, D, 10, 100001), (1, D + dt.timedelta(days=400), 10, 100001),
            (2, D, 99, 900002)]  # a later detail for a known day, a repeat, a new day, an unknown consultation
    therapy_rows = [(2, D + dt.timedelta(days=1), 20, 500002)]
    _clinical(spark, first).write.mode("append").parquet(f"{base}/clinical")
    _therapy(spark, therapy_rows).write.mode("append").parquet(f"{base}/therapy")
    events.visit_occurrence_from_streams(spark, f"{base}/clinical", f"{base}/therapy", consultation, f"{base}/state")
    _clinical(spark, late).write.mode("append").parquet(f"{base}/clinical")
    got = events.visit_occurrence_from_streams(spark, f"{base}/clinical", f"{base}/therapy", consultation,
                                               f"{base}/state")
    again = events.visit_occurrence_from_streams(spark, f"{base}/clinical", f"{base}/therapy", consultation,
                                                 f"{base}/state")
    batch = visits.day_maxima([_clinical(spark, first + late), _therapy(spark, therapy_rows)], consultation)
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == sorted(tuple(r) for r in batch.collect())
    assert rows == sorted(tuple(r) for r in again.collect())
    day = {(r[0], r[1]): r for r in rows}
    assert day[(1, D)][2] == 300001 and day[(1, D)][4] == "5"
    assert len(rows) == 4
