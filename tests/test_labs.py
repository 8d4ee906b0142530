"""Laboratory decoding on test records built here (made up for the test): both
layouts, code '0', a missing lookup row, the gestational-age unit rule and a
repeated record."""

from __future__ import annotations

import datetime as dt

from cdmbridge.plans import labs

D = dt.date(2020, 1, 1)
TEST_SCHEMA = ("patid long, eventdate date, consid long, staffid long, medcode int, enttype int, "
               + ", ".join(f"data{i} string" for i in range(1, 9)))


def _tables(spark):
    entity = spark.createDataFrame(
        [(500, "Numeric panel", 7), (284, "Gestation lab", 7), (600, "Qualitative test", 4), (700, "Other", 2)],
        "enttype int, description string, data_fields int")
    medical = spark.createDataFrame([(1, "AAA0000", "first"), (2, "BBB0000", "second")],
                                    "medcode int, read_code string, desc string")
    lookup = spark.createDataFrame(
        [(56, "OPR", 0, "Data not entered"), (56, "OPR", 1, "="), (83, "UNT", 0, "Data not entered"),
         (83, "UNT", 4, "mmol/L"), (85, "QLF", 0, "Data not entered"), (85, "QLF", 3, "High")],
        "lookup_type_id int, lookup_type string, code int, text string")
    return entity, medical, lookup


def test_layouts_and_codes(spark):
    entity, medical, lookup = _tables(spark)
    rows = [
        (1, D, 10, 5, 1, 500, "1", "5.5", "4", "3", "1", "9", None, None),   # full numeric result
        (1, D, 10, 5, 1, 500, "1", "5.5", "4", "3", "1", "9", None, None),   # repeated record
        (2, D, 11, 5, 2, 500, "0", "7", "0", "0", None, None, None, None),   # codes '0' read as ''
        (3, D, 12, 5, 1, 500, "9", "7", "4", "3", None, None, None, None),   # operator 9 has no lookup row: drops
        (4, D, 13, 5, 1, 284, "1", "30", "0", "0", None, None, None, None),  # gestation: unit in weeks
        (5, D, 14, 5, 2, 600, "3", "1", "2", None, None, None, None, None),  # qualitative
        (6, D, 15, 5, 9, 600, "3", "1", "2", None, None, None, None, None),  # unknown medcode: drops
        (7, D, 16, 5, 1, 700, "3", "1", "2", None, None, None, None, None),  # other layout: drops
    ]
    test = spark.createDataFrame(rows, TEST_SCHEMA)
    got = {r.patid: r for r in labs.lab_results(test, entity, medical, lookup).collect()}
    assert set(got) == {1, 2, 4, 5}
    assert (got[1].operator, got[1].value_as_number, got[1].unit, got[1].value_as_concept_id) == ("=", "5.5", "mmol/L", "High")
    assert (got[1].range_low, got[1].range_high, got[1].map_value) == ("1", "9", "500-Numeric panel")
    assert (got[2].operator, got[2].unit, got[2].value_as_concept_id) == ("", "", "")
    assert got[4].unit == "week"
    assert (got[5].operator, got[5].unit, got[5].value_as_number, got[5].value_as_concept_id) == ("", "", None, "High")
    assert (got[5].range_low, got[5].range_high) == ("1", "2")
    assert labs.decode_numeric_labs(test, entity, medical, lookup).count() == 4
    assert labs.decode_qualitative_labs(test, entity, medical, lookup).count() == 1
