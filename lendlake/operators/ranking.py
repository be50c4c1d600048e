"""Distributed running totals, global positions and exact quantiles.

A global ``Window.orderBy`` without ``partitionBy`` moves every row into one task.  Ranking work
here (ROC curves, AUC, KS, deciles, exact percentiles, stratified splits) instead uses a two-phase
prefix sum over a unique sort key:

1. Spark's range partitioning cuts the rows into as many partitions as the session shuffles to;
2. per-partition totals (one row per partition) are prefix-summed and broadcast back;
3. a window inside each partition adds the local running sums.

The plan is the same for every size, and results don't depend on where the ranges are cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.session import checkpointed

def _sort_keys(df: DataFrame, order: Sequence[tuple[str, bool]]) -> tuple[DataFrame, list[str]]:
    """Add ascending-normalised key columns (descending numeric keys are negated)."""
    names = []
    for i, (name, ascending) in enumerate(order):
        key = f"__k{i}"
        c = F.col(name)
        df = df.withColumn(key, c if ascending else -c)
        names.append(key)
    return df, names


def running_totals(
    df: DataFrame,
    order: Sequence[tuple[str, bool]],
    sums: Sequence[str] = (),
    *,
    position: str = "position",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``position`` (0-based rank under ``order``) and ``cum_<s>`` (inclusive running sum of s).

    ``order`` lists (column, ascending) and must be a total order over non-null values; descending
    keys must be numeric.
    """
    keyed, keys = _sort_keys(df, order)
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The checkpoint fixes which partition a row is in, so a lost executor can't move it.
    keyed = checkpointed(keyed.repartitionByRange(buckets, *keys).withColumn("__bucket", F.spark_partition_id()))

    w_rank = Window.partitionBy("__bucket").orderBy(*keys)
    w_cum = w_rank.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = keyed.withColumn("__local_pos", F.row_number().over(w_rank) - 1)
    for s in sums:
        local = local.withColumn(f"__local_{s}", F.sum(s).over(w_cum))

    totals = keyed.groupBy("__bucket").agg(
        F.count(F.lit(1)).alias("__bn"), *[F.sum(s).alias(f"__bt_{s}") for s in sums]
    )
    prior = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = totals.select(
        "__bucket",
        F.coalesce(F.sum("__bn").over(prior), F.lit(0)).alias("__off_n"),
        *[F.coalesce(F.sum(f"__bt_{s}").over(prior), F.lit(0)).alias(f"__off_{s}") for s in sums],
    )
    out = local.join(F.broadcast(offsets), "__bucket")
    out = out.withColumn(position, (F.col("__off_n") + F.col("__local_pos")).cast("long"))
    for s in sums:
        out = out.withColumn(f"cum_{s}", F.col(f"__off_{s}") + F.col(f"__local_{s}"))
    internal = set(keys) | {"__bucket", "__local_pos", "__bn", "__off_n"}
    internal |= {f"__local_{s}" for s in sums} | {f"__bt_{s}" for s in sums} | {f"__off_{s}" for s in sums}
    return out.drop(*[c for c in out.columns if c in internal])


def exact_quantiles(
    values: DataFrame,
    group: str,
    value: str,
    probs: Sequence[float],
    **kwargs,
) -> DataFrame:
    """Exact percentiles per group with linear interpolation between order statistics.

    ``values`` holds (group, value) rows with non-null values.  For n values the percentile p sits at
    position h = p * (n - 1) of the sorted values: v[floor h] + (h - floor h) * (v[ceil h] - v[floor h]).
    Returns (group, n, p_index, prob, quantile).  Heavy ties cost nothing: values are first counted
    per distinct value with a map-side combine, and only distinct values are ranked.
    """
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("__c"))
    ranked = running_totals(counts, [(group, True), (value, True)], ["__c"], **kwargs)
    # per-group size and start offset (one row per group: bounded by the number of groups)
    sizes = counts.groupBy(group).agg(F.sum("__c").alias("__n"))
    w = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("__start", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    wanted = F.array(
        *[
            F.struct(
                F.lit(i).alias("pi"),
                F.lit(float(p)).alias("prob"),
                F.floor(F.lit(float(p)) * (F.col("__n") - 1)).cast("long").alias("lo"),
                F.ceil(F.lit(float(p)) * (F.col("__n") - 1)).cast("long").alias("hi"),
                (F.lit(float(p)) * (F.col("__n") - 1) - F.floor(F.lit(float(p)) * (F.col("__n") - 1))).alias("frac"),
            )
            for i, p in enumerate(probs)
        ]
    )
    sizes = sizes.withColumn("__wanted", wanted)
    hits = (
        ranked.join(F.broadcast(sizes), group)
        .withColumn("__before", F.col("cum___c") - F.col("__c") - F.col("__start"))
        .withColumn("__upto", F.col("cum___c") - F.col("__start"))
        .withColumn(
            "__hit",
            F.explode(
                F.filter(
                    "__wanted",
                    lambda w_: ((w_["lo"] >= F.col("__before")) & (w_["lo"] < F.col("__upto")))
                    | ((w_["hi"] >= F.col("__before")) & (w_["hi"] < F.col("__upto"))),
                )
            ),
        )
        .select(
            group,
            "__n",
            F.col("__hit.pi").alias("p_index"),
            F.col("__hit.prob").alias("prob"),
            F.col("__hit.frac").alias("frac"),
            F.when((F.col("__hit.lo") >= F.col("__before")) & (F.col("__hit.lo") < F.col("__upto")), F.col(value)).alias("v_lo"),
            F.when((F.col("__hit.hi") >= F.col("__before")) & (F.col("__hit.hi") < F.col("__upto")), F.col(value)).alias("v_hi"),
        )
    )
    return hits.groupBy(group, "p_index").agg(
        F.first("__n").alias("n"),
        F.first("prob").alias("prob"),
        (
            F.max("v_lo").cast("double")
            + F.first("frac") * (F.max("v_hi").cast("double") - F.max("v_lo").cast("double"))
        ).alias("quantile"),
    )
