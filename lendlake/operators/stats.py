"""Model-performance and stability statistics as distributed DataFrame plans.

ROC points, AUC, KS, decile tables, PSI and the two-sample KS test.  Each first reduces the rows to
one row per distinct score (or per decile) with a map-side combine, then ranks with the bucketed
running totals of :mod:`lendlake.operators.ranking`, so no step funnels all rows through one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.columns import exact_ratio, pct
from lendlake.operators.joins import attach_one_row
from lendlake.operators.ranking import running_totals

PSI_PROBS = [i / 10 for i in range(11)]
PSI_EMPTY_SHARE = 1e-4


def score_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    """One row per distinct non-null score: bads (label 1) and goods (label 0)."""
    return (
        df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(score).cast("double").alias("threshold"))
        .agg(
            F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("bads"),
            F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("goods"),
        )
    )


def roc_points(df: DataFrame, label: str, score: str, **kwargs) -> DataFrame:
    """(threshold, tp, fp, tpr, fpr): one point per distinct score t, counting rows with score >= t."""
    counts = score_counts(df, label, score)
    totals = counts.agg(F.sum("bads").alias("__B"), F.sum("goods").alias("__G"))
    ranked = running_totals(counts, [("threshold", False)], ["bads", "goods"], **kwargs)
    out = attach_one_row(ranked, totals)
    return out.select(
        "threshold",
        F.col("cum_bads").cast("long").alias("tp"),
        F.col("cum_goods").cast("long").alias("fp"),
        F.when((F.col("__B") > 0) & (F.col("__G") > 0), F.col("cum_bads") / F.col("__B")).alias("tpr"),
        F.when((F.col("__B") > 0) & (F.col("__G") > 0), F.col("cum_goods") / F.col("__G")).alias("fpr"),
        "bads",
        "goods",
        F.col("__B").alias("total_bads"),
        F.col("__G").alias("total_goods"),
    )


def auc_from_roc(roc: DataFrame) -> DataFrame:
    """One row (n_bad, n_good, auc, gini); ties in score count one half; null when a class is empty."""
    term = F.col("bads").cast("double") * (
        F.col("total_goods") - F.col("fp") + F.lit(0.5) * F.col("goods")
    )
    agg = roc.agg(
        F.sum(term).alias("__pairs"),
        F.first("total_bads").alias("n_bad"),
        F.first("total_goods").alias("n_good"),
    )
    auc = F.when(
        (F.col("n_bad") > 0) & (F.col("n_good") > 0),
        F.col("__pairs") / (F.col("n_bad").cast("double") * F.col("n_good")),
    )
    return agg.select(
        F.coalesce(F.col("n_bad"), F.lit(0)).cast("long").alias("n_bad"),
        F.coalesce(F.col("n_good"), F.lit(0)).cast("long").alias("n_good"),
        auc.alias("auc"),
        (F.lit(2.0) * auc - 1).alias("gini"),
    )


def auc_gini(df: DataFrame, label: str, score: str, **kwargs) -> DataFrame:
    """Tie-aware AUC (Mann-Whitney) and Gini = 2 * AUC - 1 as one row."""
    roc = roc_points(df, label, score, **kwargs)
    out = auc_from_roc(roc)
    # an empty input still yields one row with null statistics
    return out


def ks_from_roc(roc: DataFrame) -> DataFrame:
    """One row (ks, ks_threshold): the greatest tpr - fpr over all points, 0 from the start point.

    Gaps are compared exactly as tp * G - fp * B; ties go to the largest threshold.
    """
    gap_exact = F.col("tp") * F.col("total_goods") - F.col("fp") * F.col("total_bads")
    agg = roc.agg(
        F.max(gap_exact).alias("__best"),
        F.max_by(F.struct(F.col("tpr"), F.col("fpr"), F.col("threshold")), F.struct(gap_exact, F.col("threshold"))).alias("__at"),
    )
    positive = F.col("__best") > 0
    return agg.select(
        F.when(positive, F.col("__at.tpr") - F.col("__at.fpr")).otherwise(F.lit(0.0)).alias("ks"),
        F.when(positive, F.col("__at.threshold")).alias("ks_threshold"),
    )


def ranked_rows(df: DataFrame, score: str, tie: str, **kwargs) -> DataFrame:
    """Rows with their 0-based position under score descending, tie key ascending, plus n."""
    base = df.where(F.col(score).isNotNull())
    ranked = running_totals(base, [(score, False), (tie, True)], **kwargs)
    n = base.agg(F.count(F.lit(1)).alias("__n"))
    return attach_one_row(ranked, n)


def _exact_round(num: Column, den: Column, places: int) -> Column:
    """num / den * 100 rounded half-up in decimal arithmetic."""
    return pct(num, den, places)


def lift_table(df: DataFrame, label: str, score: str, tie: str, **kwargs) -> DataFrame:
    """Ten-decile lift table from the highest score: decile = max(1, ceil(10 i / (n - 1)))."""
    ranked = ranked_rows(df, score, tie, **kwargs)
    decile = F.greatest(F.lit(1), F.expr("(10 * position + __n - 2) div (__n - 1)")).cast("int")
    per = (
        ranked.withColumn("decile", decile)
        .groupBy("decile")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("bads"),
        )
        .withColumn("goods", F.col("n") - F.col("bads"))
    )
    # at most ten rows from here on
    w_all = Window.partitionBy()
    w_cum = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = (
        per.withColumn("__N", F.sum("n").over(w_all))
        .withColumn("__B", F.sum("bads").over(w_all))
        .withColumn("__G", F.sum("goods").over(w_all))
        .withColumn("__cb", F.sum("bads").over(w_cum))
        .withColumn("__cg", F.sum("goods").over(w_cum))
    )
    bad_rate = F.round(exact_ratio(F.col("bads"), F.col("n")) * F.lit(100).cast("decimal(3,0)"), 2)
    # lift divides the already rounded bad rate by the overall bad rate in percent
    lift = F.when(
        F.col("__B") > 0,
        F.round(exact_ratio(bad_rate * F.col("__N"), F.col("__B") * 100), 2),
    ).otherwise(F.lit(0))
    ks = _exact_round(
        F.col("__cb") * F.col("__G") - F.col("__cg") * F.col("__B"), F.col("__B") * F.col("__G"), 2
    )
    return t.select(
        "decile",
        F.col("n").cast("long").alias("n"),
        "bads",
        F.col("goods").cast("long").alias("goods"),
        bad_rate.cast("double").alias("bad_rate_pct"),
        lift.cast("double").alias("lift"),
        _exact_round(F.col("__cb"), F.col("__B"), 2).alias("cum_bad_pct"),
        _exact_round(F.col("__cg"), F.col("__G"), 2).alias("cum_good_pct"),
        ks.alias("ks_pct"),
    ).orderBy("decile")


def ks_decile_table(df: DataFrame, label: str, score: str, tie: str, **kwargs) -> DataFrame:
    """Monitoring decile table: decile = min(10, 1 + floor(10 i / (n - 1))), absolute KS gap."""
    spark = df.sparkSession
    ranked = ranked_rows(df, score, tie, **kwargs)
    decile = F.least(F.lit(10), F.lit(1) + F.expr("(10 * position) div (__n - 1)")).cast("int")
    per = (
        ranked.withColumn("decile", decile)
        .groupBy("decile")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("bads"),
        )
    )
    all_deciles = spark.range(1, 11).select(F.col("id").cast("int").alias("decile"))
    per = (
        all_deciles.join(per, "decile", "left")
        .select("decile", F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.coalesce("bads", F.lit(0)).cast("long").alias("bads"))
        .withColumn("goods", F.col("n") - F.col("bads"))
    )
    w_all = Window.partitionBy()
    w_cum = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = (
        per.withColumn("__TB", F.greatest(F.sum("bads").over(w_all), F.lit(1)))
        .withColumn("__TG", F.greatest(F.sum("n").over(w_all) - F.col("__TB"), F.lit(1)))
        .withColumn("__cb", F.sum("bads").over(w_cum))
        .withColumn("__cg", F.sum("goods").over(w_cum))
    )
    return t.select(
        "decile",
        "n",
        "bads",
        "goods",
        _exact_round(F.col("bads"), F.greatest(F.col("n"), F.lit(1)), 2).alias("bad_rate_pct"),
        _exact_round(F.col("__cb"), F.col("__TB"), 2).alias("cum_bad_pct"),
        _exact_round(F.col("__cg"), F.col("__TG"), 2).alias("cum_good_pct"),
        _exact_round(
            F.abs(F.col("__cb") * F.col("__TG") - F.col("__cg") * F.col("__TB")), F.col("__TB") * F.col("__TG"), 2
        ).alias("ks_pct"),
    ).orderBy("decile")


def _wanted_positions(n: Column, probs: list[float]) -> Column:
    """Array of (p_index, prob, lo, hi, frac) for linear-interpolation percentiles of n values."""
    return F.array(
        *[
            F.struct(
                F.lit(i).alias("pi"),
                F.lit(float(p)).alias("prob"),
                F.floor(F.lit(float(p)) * (n - 1)).cast("long").alias("lo"),
                F.ceil(F.lit(float(p)) * (n - 1)).cast("long").alias("hi"),
                (F.lit(float(p)) * (n - 1) - F.floor(F.lit(float(p)) * (n - 1))).alias("frac"),
            )
            for i, p in enumerate(probs)
        ]
    )


def kolmogorov_pvalue(t: Column, terms: int = 100) -> Column:
    """Asymptotic p-value Q(t) = 2 sum_{k>=1} (-1)^(k-1) exp(-2 k^2 t^2), clipped to [0, 1].

    For t < 1 the same function is evaluated through its theta-function identity
    1 - sqrt(2 pi) / t * sum_{k>=1} exp(-(2k-1)^2 pi^2 / (8 t^2)), which converges fast there.
    """
    ks = F.sequence(F.lit(1), F.lit(terms))
    alternating = F.lit(2.0) * F.aggregate(
        ks,
        F.lit(0.0),
        lambda acc, k: acc + F.pow(F.lit(-1.0), k - 1) * F.exp(F.lit(-2.0) * k * k * t * t),
    )
    theta = F.lit(1.0) - F.lit(math.sqrt(2 * math.pi)) / t * F.aggregate(
        ks,
        F.lit(0.0),
        lambda acc, k: acc + F.exp(-((F.lit(2.0) * k - 1) ** 2) * F.lit(math.pi**2) / (F.lit(8.0) * t * t)),
    )
    p = F.when(t <= 0, F.lit(1.0)).when(t < 1, theta).otherwise(alternating)
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), p))


def stability_by_group(
    baseline: DataFrame, current: DataFrame, group: str, value: str, min_rows: int = 5, **kwargs
) -> DataFrame:
    """PSI and two-sample KS per group from one ranking of the distinct (group, value) counts.

    Both sets are reduced to counts per distinct value (map-side combined), ranked once with the
    bucketed running totals, and every statistic is read off that ranked table:

    * KS: D = max |F_b - F_c| over the distinct values, p from the Kolmogorov distribution (null
      when either side has fewer than ``min_rows`` values);
    * PSI: edges = distinct exact 0, 10, ..., 100th percentiles of the baseline (linear
      interpolation, found from the baseline's running counts); bins [e0, e1), ..., [e(k-1), ek],
      last closed; values outside [e0, ek] are not counted but stay in the denominators; an empty
      bin has share 1e-4; fewer than three edges gives 0.

    Returns (group, n_baseline, n_current, psi, ks_stat, ks_pval).
    """
    b = baseline.select(group, F.col(value).cast("double").alias("__v")).where(F.col("__v").isNotNull())
    c = current.select(group, F.col(value).cast("double").alias("__v")).where(F.col("__v").isNotNull())
    both = b.select(group, "__v", F.lit(1).alias("__ib"), F.lit(0).alias("__ic")).unionByName(
        c.select(group, "__v", F.lit(0).alias("__ib"), F.lit(1).alias("__ic"))
    )
    counts = both.groupBy(group, "__v").agg(F.sum("__ib").alias("nb"), F.sum("__ic").alias("nc"))
    ranked = running_totals(counts, [(group, True), ("__v", True)], ["nb", "nc"], **kwargs)
    sizes = ranked.groupBy(group).agg(F.sum("nb").alias("n_baseline"), F.sum("nc").alias("n_current"))
    w = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    # one row per group (bounded by the number of groups)
    sizes = (
        sizes.withColumn("__sb", F.coalesce(F.sum("n_baseline").over(w), F.lit(0)))
        .withColumn("__sc", F.coalesce(F.sum("n_current").over(w), F.lit(0)))
        .withColumn("__wanted", _wanted_positions(F.col("n_baseline"), PSI_PROBS))
    )
    r = (
        ranked.join(F.broadcast(sizes), group)
        .withColumn("__cb", F.col("cum_nb") - F.col("__sb"))
        .withColumn("__cc", F.col("cum_nc") - F.col("__sc"))
    )
    n, m = F.col("n_baseline").cast("double"), F.col("n_current").cast("double")

    ks = r.groupBy(group).agg(F.max(F.abs(F.try_divide("__cb", n) - F.try_divide("__cc", m))).alias("__d"))

    before, upto = F.col("__cb") - F.col("nb"), F.col("__cb")
    hits = (
        r.where(F.col("nb") > 0)
        .withColumn(
            "__hit",
            F.explode(
                F.filter(
                    "__wanted",
                    lambda w_: ((w_["lo"] >= before) & (w_["lo"] < upto)) | ((w_["hi"] >= before) & (w_["hi"] < upto)),
                )
            ),
        )
        .select(
            group,
            F.col("__hit.pi").alias("pi"),
            F.col("__hit.frac").alias("frac"),
            F.when((F.col("__hit.lo") >= before) & (F.col("__hit.lo") < upto), F.col("__v")).alias("v_lo"),
            F.when((F.col("__hit.hi") >= before) & (F.col("__hit.hi") < upto), F.col("__v")).alias("v_hi"),
        )
    )
    quantiles = hits.groupBy(group, "pi").agg(
        (F.max("v_lo") + F.first("frac") * (F.max("v_hi") - F.max("v_lo"))).alias("q")
    )
    edges = quantiles.groupBy(group).agg(
        F.array_distinct(F.transform(F.array_sort(F.collect_list(F.struct("pi", "q"))), lambda s: s["q"])).alias("edges")
    )
    k = F.size("edges") - 1
    inner = F.slice("edges", 2, F.greatest(k - 1, F.lit(0)))
    binned = (
        r.select(group, "__v", "nb", "nc", "n_baseline", "n_current")
        .join(F.broadcast(edges), group)
        .where((F.col("__v") >= F.col("edges")[0]) & (F.col("__v") <= F.element_at("edges", -1)))
        .withColumn("__bin", F.size(F.filter(inner, lambda e: e <= F.col("__v"))))
        .groupBy(group, "__bin")
        .agg(F.sum("nb").alias("__bb"), F.sum("nc").alias("__bc"))
    )
    bins = edges.select(group, F.explode(F.sequence(F.lit(0), F.greatest(k - 1, F.lit(0)))).alias("__bin"), k.alias("__k"))
    share_b = F.try_divide(F.coalesce("__bb", F.lit(0)), F.col("n_baseline"))
    share_c = F.try_divide(F.coalesce("__bc", F.lit(0)), F.col("n_current"))
    terms = (
        bins.join(binned, [group, "__bin"], "left")
        .join(F.broadcast(sizes.select(group, "n_baseline", "n_current")), group)
        .withColumn("__sb", F.when(share_b == 0, F.lit(PSI_EMPTY_SHARE)).otherwise(share_b))
        .withColumn("__sc", F.when(share_c == 0, F.lit(PSI_EMPTY_SHARE)).otherwise(share_c))
        .withColumn("__term", (F.col("__sc") - F.col("__sb")) * F.log(F.col("__sc") / F.col("__sb")))
    )
    psi = terms.groupBy(group).agg(F.when(F.first("__k") + 1 < 3, F.lit(0.0)).otherwise(F.sum("__term")).alias("psi"))
    enough = (F.col("n_baseline") >= min_rows) & (F.col("n_current") >= min_rows)
    t = F.col("__d") * F.sqrt(F.try_divide(n * m, n + m))
    # A group without a value on either side has no ranked row, but still a result.
    groups = baseline.select(group).union(current.select(group)).distinct()
    return (
        groups.join(sizes.select(group, "n_baseline", "n_current"), group, "left")
        .fillna(0, ["n_baseline", "n_current"])
        .join(psi, group, "left")
        .join(ks, group, "left")
        .select(
            group,
            F.col("n_baseline").cast("long").alias("n_baseline"),
            F.col("n_current").cast("long").alias("n_current"),
            F.coalesce("psi", F.lit(0.0)).alias("psi"),
            F.when(enough, F.col("__d")).alias("ks_stat"),
            F.when(enough, kolmogorov_pvalue(t)).alias("ks_pval"),
        )
    )


def psi_by_group(baseline: DataFrame, current: DataFrame, group: str, value: str, **kwargs) -> DataFrame:
    """Population stability index per group: (group, n_baseline, n_current, psi)."""
    return stability_by_group(baseline, current, group, value, **kwargs).select(group, "n_baseline", "n_current", "psi")


def ks_two_sample(baseline: DataFrame, current: DataFrame, group: str, value: str, min_rows: int = 5, **kwargs) -> DataFrame:
    """Two-sample KS per group: (group, n_baseline, n_current, ks_stat, ks_pval)."""
    return stability_by_group(baseline, current, group, value, min_rows, **kwargs).select(
        group, "n_baseline", "n_current", "ks_stat", "ks_pval"
    )


def unpivot_numeric(df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str], name: str = "feature",
                    value: str = "value") -> DataFrame:
    """Long form (ids..., feature, value) of numeric columns, values as double, nulls kept."""
    return df.select(
        *id_cols, *[F.col(c).cast("double").alias(c) for c in value_cols]
    ).unpivot(list(id_cols), list(value_cols), name, value)
