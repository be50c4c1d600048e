"""Feeds delivered as CSV: a dialect that loses nothing, and conversion of text to declared types.

An empty field is null and ``""`` is empty text; quotes inside a quoted field are doubled; blanks,
backslashes and line breaks stand as they are.  A field may span lines, so Spark reads each file in
one task: deliver large feeds as a folder of many files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIALECT = dict(header=True, quote='"', escape='"', lineSep="\n", nullValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
OUTER_SPACE = r"^\s+|\s+$"


def write_csv(df: DataFrame, path: str, rows_per_file: int = 200_000) -> None:
    """Write ``df`` (two columns or more) as a folder of CSV files from which ``read_csv`` gets every value back as text."""
    df.write.options(**DIALECT, emptyValue='""', maxRecordsPerFile=rows_per_file).csv(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every column of a CSV file or folder as text, named by its header.

    Spark reads both kinds of empty field alike unless empty text gets a mark; a new random mark can't stand in the files."""
    mark = f"empty-{uuid.uuid4().hex}"
    lines = spark.read.options(**DIALECT, emptyValue=mark, multiLine=True, mode="FAILFAST").csv(path)
    return lines.select(*(F.when(F.col(f"`{c}`") != mark, F.col(f"`{c}`")).when(F.col(f"`{c}`") == mark, "").alias(c) for c in lines.columns))


def converted(text: Column, kind: T.DataType) -> Column:
    """``text`` as a value of ``kind``; null if it is null or doesn't say exactly such a value.

    Text stays as it is.  Elsewhere outer white space is ignored, whole numbers may end in ``.0``, decimals
    may not have more places than the type, and dates are calendar dates written yyyy-MM-dd."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.BooleanType):
        bare = F.lower(F.regexp_replace(text, OUTER_SPACE, ""))
        return F.when(bare == "true", True).when(bare == "false", False)
    if isinstance(kind, T.IntegralType):
        form = "[+-]?[0-9]+"
    elif isinstance(kind, T.DecimalType):
        form = rf"[+-]?[0-9]+(\.[0-9]{{0,{kind.scale}}}0*)?"
    elif isinstance(kind, T.DateType):
        form = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    else:
        raise TypeError(f"no text form for {kind.simpleString()}")
    # Most values have the plain form and need no replacement, which costs more than all else here.
    bare = F.regexp_replace(text, OUTER_SPACE, "")
    if isinstance(kind, T.IntegralType):
        bare = F.regexp_replace(bare, r"(?<=[0-9])\.0$", "")
    return F.coalesce(F.when(text.rlike(rf"^{form}\z"), text.try_cast(kind)), F.when(bare.rlike(f"^{form}$"), bare.try_cast(kind)))


def strictly_typed(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """``lines`` with the declared columns and types; a value that doesn't fit stops the job and is named.

    A declared column that the delivery lacks is null."""

    def value(f: T.StructField) -> Column:
        if f.name not in lines.columns:
            return F.lit(None).cast(f.dataType)
        text = F.col(f.name)
        made = converted(text, f.dataType)
        stop = F.raise_error(F.concat(F.lit(f"{f.name} is not {f.dataType.simpleString()}: "), text)).cast(f.dataType)
        return made if isinstance(f.dataType, T.StringType) else F.coalesce(made, F.when(text.isNotNull(), stop))

    return lines.select(*(value(f).alias(f.name) for f in schema.fields))


def leniently_typed(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """``lines`` with the declared columns and types; values that don't fit are null.

    ``bad_columns`` names those of a line in ascending order, and ``line`` holds it as delivered."""
    fields = [f for f in schema.fields if f.name in lines.columns]
    typed = lines.select(F.struct(*lines.columns).alias("line"), *(converted(F.col(f.name), f.dataType).alias(f.name) for f in fields))
    bad = [F.when(F.col(f"line.{f.name}").isNotNull() & F.col(f.name).isNull(), F.lit(f.name)) for f in sorted(fields, key=lambda f: f.name)]
    absent = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in lines.columns]
    return typed.select("line", *(f.name for f in fields), *absent, F.array_compact(F.array(*bad)).alias("bad_columns"))
