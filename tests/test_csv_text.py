"""Text deliveries: lossless CSV, strict and lenient conversion.  All values are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendlake.sources.csv_text import leniently_typed, read_csv, strictly_typed, write_csv
from lendlake.sources.ingest import load_damaged, table_differences

TEXTS = [None, "", " ", " a ", "\t", "a,b", '"', '""', 'a"b', "\\", '\\"', "\\N", "null", "a\nb", "a\r\nb", "\r", "\n", "é€𝄞", "#x", "\x00", "﻿x", '"",\n']


def test_csv_keeps_every_text(spark, tmp_path):
    rows = [(t, i, u) for i, t in enumerate(TEXTS) for u in TEXTS]
    df = spark.createDataFrame(rows, "t string, i int, u string")
    write_csv(df, str(tmp_path / "x.csv"), rows_per_file=50)
    back = strictly_typed(read_csv(spark, str(tmp_path / "x.csv")), df.schema)
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, rows))


CASES = {
    "int": {" 7 ": 7, "7.0": 7, "-0": 0, "+5": 5, "7.5": None, "7.00": None, "2147483648": None, "1e3": None, "": None, "7 months": None, "٣": None},
    "decimal(6,2)": {"1.5": Decimal("1.50"), "1.500": Decimal("1.50"), "\t1\n": Decimal(1), "1.005": None, "12345.6": None, "NaN": None, "Rs. 1": None, "1,000": None},
    "date": {"2024-02-29": dt.date(2024, 2, 29), " 2024-01-05": dt.date(2024, 1, 5), "2023-02-29": None, "2024": None, "05/01/2024": None, "2024-01-05T00:00": None},
    "boolean": {"TRUE": True, " false ": False, "yes": None, "1": None},
    "string": {" a ": " a ", "": ""},
}


@pytest.mark.parametrize("kind", CASES)
def test_conversion(spark, kind):
    lines = spark.createDataFrame([(k,) for k in CASES[kind]] + [(None,)], "v string")
    schema = StructType.fromDDL(f"v {kind}, gone int")
    found = {r.line.v: (r.v, r.bad_columns, r.gone) for r in leniently_typed(lines, schema).collect()}
    assert found == {text: (value, [] if value is not None else ["v"], None) for text, value in CASES[kind].items()} | {None: (None, [], None)}
    good = [text for text, value in CASES[kind].items() if value is not None]
    assert strictly_typed(lines.where(F.col("v").isin(good) | F.col("v").isNull()), schema).count() == len(good) + 1
    for text in set(CASES[kind]) - set(good):
        with pytest.raises(PySparkException, match="v is not"):
            strictly_typed(lines.where(F.col("v") == text), schema).collect()


def test_damaged_lines_are_kept_once(spark, tmp_path):
    lines = spark.createDataFrame([("1", "x", None), ("1", "5", "a"), ("TOTAL", "9", "b"), (None, None, None)], "application_id string, foir string, extra string")
    rows, quarantine = load_damaged(lines, "application_form", "application_id", str(tmp_path))
    assert [(r.application_id, r.foir, r.bad_columns) for r in rows.orderBy("foir").collect()] == [(1, None, ["foir"]), (1, Decimal(5), [])]
    assert {tuple(r) for r in quarantine.collect()} == {("TOTAL", "9", "b"), (None, None, None)}


def test_differences_count_repeated_rows(spark):
    make = lambda rows: spark.createDataFrame(rows, "a int, b string")
    left, right = make([(1, None), (1, None), (1, None), (2, ""), (3, "x")]), make([(1, None), (2, None), (3, "x"), (3, "x")])
    assert tuple(table_differences(left, right, "t").first()) == ("t", 5, 3, 4, 3, 2, False)
    assert tuple(table_differences(left.limit(0), right.limit(0), "t").first()) == ("t", 0, 0, 0, 0, 0, True)


def test_strict_typing_converts_each_value_once(spark):
    lines = spark.createDataFrame([("2024-01-31",), (" 2024-02-29 ",), (None,)], "day string")
    typed = strictly_typed(lines, StructType.fromDDL("day date"))
    assert [str(row.day) for row in typed.collect()] == ["2024-01-31", "2024-02-29", "None"]
    assert typed._jdf.queryExecution().analyzed().toString().count("regexp_replace") <= 2
