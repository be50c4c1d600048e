"""Model-table preparation: imputation, winsorising, standardising, stratified split and folds.

Statistics are computed in one global aggregate per job (exact medians and percentiles through the
distributed quantile operator, means and deviations through ``avg`` / ``stddev_pop``) and applied in
one projection, so each preparation step is two passes over the data whatever the column count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StringType

from lendlake.operators.joins import attach_one_row
from lendlake.operators.ranking import exact_quantiles, running_totals


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value) for the non-null values of numeric columns, values as double."""
    return (
        df.select(*[F.col(c).cast("double").alias(c) for c in cols])
        .unpivot([], list(cols), "column_name", "value")
        .where(F.col("value").isNotNull())
    )


def column_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], **kwargs) -> dict[str, list[float | None]]:
    """Exact percentiles of several columns, fetched as a small {column: [q per prob]} map.

    The result has len(cols) * len(probs) numbers; the ranking itself runs distributed.
    """
    if not cols:
        return {}
    q = exact_quantiles(_long_values(df, cols), "column_name", "value", probs, **kwargs)
    out: dict[str, list[float | None]] = {c: [None] * len(probs) for c in cols}
    for r in q.collect():
        out[r["column_name"]][r["p_index"]] = r["quantile"]
    return out


def column_modes(df: DataFrame, cols: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-null value per text column, the lowest value winning ties."""
    if not cols:
        return {}
    long = df.select(*cols).unpivot([], list(cols), "column_name", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column_name").agg(F.min_by("value", F.struct((-F.col("n")).alias("k"), F.col("value"))).alias("mode"))
    out: dict[str, str | None] = {c: None for c in cols}
    for r in best.collect():
        out[r["column_name"]] = r["mode"]
    return out


def impute(df: DataFrame, numeric: Sequence[str] | None = None, text: Sequence[str] | None = None,
           exclude: Sequence[str] = (), fit_on: DataFrame | None = None, **kwargs) -> DataFrame:
    """Fill nulls: numeric columns with their exact median, text columns with their mode.

    Statistics come from ``fit_on`` (default ``df``); a column with no value at all stays null.
    Numeric columns whose median is fractional become double.  A median is only looked for where it
    can change something: columns of doubles without a null stay as they are.
    """
    fit = fit_on if fit_on is not None else df
    numeric = list(numeric) if numeric is not None else numeric_columns(df, exclude)
    text = list(text) if text is not None else string_columns(df, exclude)
    doubles = [f.name for f in df.schema.fields if f.name in numeric and isinstance(f.dataType, DoubleType)]
    nulls = df.agg(F.lit(0), *[F.count_if(F.col(c).isNull()).alias(c) for c in doubles]).first()
    numeric = [c for c in numeric if c not in doubles or nulls[c]]
    medians = column_quantiles(fit, numeric, [0.5], **kwargs)
    modes = column_modes(fit, text)
    cols = []
    for f in df.schema.fields:
        c = f.name
        if c in medians and medians[c][0] is not None:
            m = medians[c][0]
            if isinstance(f.dataType, NumericType) and float(m).is_integer():
                cols.append(F.coalesce(F.col(c), F.lit(m).cast(f.dataType)).alias(c))
            else:
                cols.append(F.coalesce(F.col(c).cast("double"), F.lit(float(m))).alias(c))
        elif c in modes and modes[c] is not None:
            cols.append(F.coalesce(F.col(c), F.lit(modes[c])).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def winsorise(df: DataFrame, cols: Sequence[str], lower: float = 0.01, upper: float = 0.99,
              fit_on: DataFrame | None = None, **kwargs) -> DataFrame:
    """Clip columns to their exact lower / upper percentiles (linear interpolation); nulls stay null."""
    fit = fit_on if fit_on is not None else df
    present = [c for c in cols if c in df.columns]
    bounds = column_quantiles(fit, present, [lower, upper], **kwargs)
    out = []
    for c in df.columns:
        if c in bounds and bounds[c][0] is not None:
            lo, hi = bounds[c]
            v = F.col(c).cast("double")
            out.append(F.when(v < lo, F.lit(lo)).when(v > hi, F.lit(hi)).otherwise(v).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def standardise(df: DataFrame, cols: Sequence[str], keep: Sequence[str], fit_on: DataFrame | None = None,
                prefix: str = "z_") -> DataFrame:
    """(value - mean) / population deviation per column, statistics from ``fit_on`` (default ``df``).

    0 when the deviation is 0, null when the value is null.
    """
    fit = fit_on if fit_on is not None else df
    stats = fit.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"__m_{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"__s_{i}") for i, c in enumerate(cols)],
    )
    j = attach_one_row(df, stats)
    z = []
    for i, c in enumerate(cols):
        v, m, s = F.col(c).cast("double"), F.col(f"__m_{i}"), F.col(f"__s_{i}")
        z.append(F.when(v.isNull(), F.lit(None)).when(s == 0, F.lit(0.0)).otherwise((v - m) / s).alias(f"{prefix}{c}"))
    return j.select(*keep, *z)


def _class_positions(df: DataFrame, id_col: str, label: str, seed: int, salt: str, **kwargs) -> DataFrame:
    """Position of every row inside its label class, in the order of a seeded hash of the id."""
    keyed = df.withColumn("__h", F.xxhash64(F.col(id_col), F.lit(seed), F.lit(salt)))
    ranked = running_totals(keyed, [(label, True), ("__h", True), (id_col, True)], **kwargs)
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)
    # one row per class
    sizes = sizes.withColumn("__start", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    return ranked.join(F.broadcast(sizes), label).withColumn("__pos", F.col("position") - F.col("__start")).drop(
        "position", "__h"
    )


def stratified_split(df: DataFrame, id_col: str, label: str, test_share: float = 0.2, seed: int = 42,
                     **kwargs) -> DataFrame:
    """Add ``split`` ('train' / 'test'): round-half-up(test_share * n_c) rows of each class are test.

    Rows are ordered inside their class by a seeded hash of the id, so the split depends only on the
    ids, the seed and the input set, not on partitioning or row order.
    """
    p = _class_positions(df, id_col, label, seed, "split", **kwargs)
    n_test = F.floor(F.col("__n") * F.lit(test_share) + F.lit(0.5))
    return p.withColumn("split", F.when(F.col("__pos") < n_test, "test").otherwise("train")).drop("__n", "__start", "__pos")


def stratified_folds(df: DataFrame, id_col: str, label: str, k: int = 5, seed: int = 42, **kwargs) -> DataFrame:
    """Add ``fold`` in 0..k-1: inside each class rows are dealt round-robin in seeded hash order."""
    p = _class_positions(df, id_col, label, seed, "fold", **kwargs)
    return p.withColumn("fold", (F.col("__pos") % k).cast("int")).drop("__n", "__start", "__pos")


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """(label, rows, weight = n / (2 * rows)) per class present: balanced weights for two classes."""
    g = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = Window.partitionBy()  # over at most two rows
    return g.select(
        F.col(label).cast("int").alias(label),
        "rows",
        (F.sum("rows").over(total) / (F.lit(2.0) * F.col("rows"))).alias("weight"),
    ).orderBy(label)
