"""Model validation, score scaling, banding and drift over a labelled, probability-scored set.

The common input is ``validation_base``: labelled loans with a bureau-based stand-in probability of
default, pd = (900 - bureau score) / 600.  The same operators validate and monitor the trained model
(see :mod:`lendlake.plans.modeling`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.functions.columns import pct, psi_action, psi_status, validation_ks_status
from lendlake.functions.scoring import band_attributes, band_contiguous, band_rank, band_strict, pd_to_score
from lendlake.operators import prep, stats
from lendlake.operators.joins import attach_one_row
from lendlake.plans.current import current_loans, latest_cibil_pull
from lendlake.plans.targets import target_mob_window
from lendlake.session import checkpointed
from lendlake.sources.catalog import Feeds

SPLIT_DATE = dt.date(2023, 1, 1)
MONITORED_FEATURES = ["pd", "bureau_score", "sanction_amount", "interest_rate", "tenure_months"]
PSI_MIN_ROWS = 10
DRIFT_MIN_ROWS = 5


# ---------------------------------------------------------------- base

def validation_base(f: Feeds) -> DataFrame:
    """Labelled loans with their current loan terms and a bureau-score stand-in default probability."""
    labels = target_mob_window(f.dpd_history, f.settlement_cases, f.write_off_data)
    loans = current_loans(f.loan_master).select(
        "loan_id", "customer_id", "disbursement_date", "sanction_amount", "interest_rate", "tenure_months"
    )
    cibil = latest_cibil_pull(f.bureau_cibil).select("customer_id", "bureau_score").where(F.col("bureau_score").isNotNull())
    j = labels.select("loan_id", "target_default").join(loans, "loan_id").join(cibil, "customer_id")
    return j.select(
        "loan_id",
        "disbursement_date",
        F.col("target_default").cast("int").alias("label"),
        "bureau_score",
        ((F.lit(900) - F.col("bureau_score")) / F.lit(600.0)).alias("pd"),
        F.col("sanction_amount").cast("double").alias("sanction_amount"),
        F.col("interest_rate").cast("double").alias("interest_rate"),
        F.col("tenure_months").cast("double").alias("tenure_months"),
    )


# ---------------------------------------------------------------- scoring

def scores(base: DataFrame, pd_col: str = "pd") -> DataFrame:
    """(loan_id, pd, score) with the policy's points-to-double-odds scaling."""
    return base.select("loan_id", F.col(pd_col).alias("pd"), pd_to_score(F.col(pd_col)).alias("score"))


def banded(scored: DataFrame, contiguous: bool = False) -> DataFrame:
    """(loan_id, score, band, band attributes): strict table lookup or gap-free lookup."""
    band = band_contiguous(F.col("score")) if contiguous else band_strict(F.col("score"))
    b = scored.select("loan_id", "score", band.alias("band"))
    return b.select("loan_id", "score", "band", *band_attributes(F.col("band")))


def band_distribution(strict_bands: DataFrame, scored: DataFrame) -> DataFrame:
    """Loans, share, average score and probability per band, in policy order."""
    j = strict_bands.select("loan_id", "band").join(scored.select("loan_id", "score", "pd"), "loan_id")
    g = j.groupBy("band").agg(
        F.count(F.lit(1)).alias("loans"),
        F.avg(F.col("score").cast("decimal(24,4)")).alias("__s"),
        F.avg("pd").alias("__p"),
    )
    total = g.agg(F.sum("loans").alias("__total"))
    return (
        attach_one_row(g, total)
        .select(
            "band",
            "loans",
            pct("loans", "__total", 1).alias("pct"),
            F.round("__s", 1).cast("double").alias("avg_score"),
            F.round("__p", 4).alias("avg_pd"),
        )
        .orderBy(band_rank(F.col("band")))
    )


def approval_summary(strict_bands: DataFrame) -> DataFrame:
    """Shares auto-approved (A1), approved including scrutiny (A1, A2, B1) and declined (D)."""
    g = strict_bands.agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("band") == "A1", 1)).alias("auto_approve"),
        F.count(F.when(F.col("band").isin("A1", "A2", "B1"), 1)).alias("approve"),
        F.count(F.when(F.col("band") == "D", 1)).alias("decline"),
    )
    return g.select(
        "total",
        "auto_approve",
        pct("auto_approve", "total", 1).alias("auto_approve_pct"),
        "approve",
        pct("approve", "total", 1).alias("approve_pct"),
        "decline",
        pct("decline", "total", 1).alias("decline_pct"),
    )


# ---------------------------------------------------------------- discrimination

def confusion_matrix(base: DataFrame, label: str = "label", pd_col: str = "pd", cutoff: float = 0.5) -> DataFrame:
    """Counts of every (actual, predicted) pair at the cut-off, empty pairs included."""
    spark = base.sparkSession
    pred = base.select(
        F.col(label).cast("int").alias("actual"), F.when(F.col(pd_col) >= cutoff, 1).otherwise(0).alias("predicted")
    )
    counts = pred.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("loans"))
    grid = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    return (
        grid.join(counts, ["actual", "predicted"], "left")
        .select("actual", "predicted", F.coalesce("loans", F.lit(0)).cast("long").alias("loans"))
        .orderBy("actual", "predicted")
    )


def classification_report(confusion: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted averages."""
    c = confusion.agg(
        F.sum(F.when((F.col("actual") == 0) & (F.col("predicted") == 0), F.col("loans")).otherwise(0)).alias("tn"),
        F.sum(F.when((F.col("actual") == 0) & (F.col("predicted") == 1), F.col("loans")).otherwise(0)).alias("fp"),
        F.sum(F.when((F.col("actual") == 1) & (F.col("predicted") == 0), F.col("loans")).otherwise(0)).alias("fn"),
        F.sum(F.when((F.col("actual") == 1) & (F.col("predicted") == 1), F.col("loans")).otherwise(0)).alias("tp"),
    )

    def safe(num, den):
        return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))

    def f1(p, r):
        return F.when(p + r > 0, F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0))

    tn, fp, fn, tp = F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")
    n = tn + fp + fn + tp
    p0, r0 = safe(tn, tn + fn), safe(tn, tn + fp)
    p1, r1 = safe(tp, tp + fp), safe(tp, tp + fn)
    s0, s1 = tn + fp, tp + fn
    rows = F.array(
        F.struct(F.lit("0").alias("class_label"), p0.alias("precision"), r0.alias("recall"), f1(p0, r0).alias("f1"),
                 s0.cast("long").alias("support")),
        F.struct(F.lit("1").alias("class_label"), p1.alias("precision"), r1.alias("recall"), f1(p1, r1).alias("f1"),
                 s1.cast("long").alias("support")),
        F.struct(F.lit("accuracy").alias("class_label"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), safe(tn + tp, n).alias("f1"), n.cast("long").alias("support")),
        F.struct(F.lit("macro avg").alias("class_label"), ((p0 + p1) / 2).alias("precision"), ((r0 + r1) / 2).alias("recall"),
                 ((f1(p0, r0) + f1(p1, r1)) / 2).alias("f1"), n.cast("long").alias("support")),
        F.struct(F.lit("weighted avg").alias("class_label"), safe(p0 * s0 + p1 * s1, n).alias("precision"),
                 safe(r0 * s0 + r1 * s1, n).alias("recall"), safe(f1(p0, r0) * s0 + f1(p1, r1) * s1, n).alias("f1"),
                 n.cast("long").alias("support")),
    )
    return c.select(F.explode(rows).alias("r")).select("r.*")


def roc_points(base: DataFrame, label: str = "label", pd_col: str = "pd", **kwargs) -> DataFrame:
    return stats.roc_points(base, label, pd_col, **kwargs).select("threshold", "tp", "fp", "tpr", "fpr")


def auc_gini(base: DataFrame, label: str = "label", pd_col: str = "pd", **kwargs) -> DataFrame:
    return stats.auc_from_roc(stats.roc_points(base, label, pd_col, **kwargs))


def ks_statistic(base: DataFrame, label: str = "label", pd_col: str = "pd", **kwargs) -> DataFrame:
    ks = stats.ks_from_roc(stats.roc_points(base, label, pd_col, **kwargs))
    return ks.select("ks", "ks_threshold", validation_ks_status(F.col("ks")).alias("ks_status"))


def peak_decile_ks(lift: DataFrame) -> DataFrame:
    """The decile where the signed KS gap of a lift table peaks (the first such decile on ties)."""
    return lift.agg(
        F.min_by("decile", F.struct((-F.col("ks_pct")).alias("k"), F.col("decile"))).alias("decile"),
        F.max("ks_pct").alias("ks_pct"),
    )


# ---------------------------------------------------------------- stability

def split_by_date(base: DataFrame, split_date: dt.date = SPLIT_DATE) -> tuple[DataFrame, DataFrame]:
    """Baseline (disbursed before the split date) and current (on or after); null dates in neither."""
    d = F.col("disbursement_date")
    return base.where(d < F.lit(split_date)), base.where(d >= F.lit(split_date))


def _long(df: DataFrame, features: list[str]) -> DataFrame:
    return stats.unpivot_numeric(df, [], features)


def score_psi(baseline: DataFrame, current: DataFrame, pd_col: str = "pd", **kwargs) -> DataFrame:
    """PSI of the probability between baseline and current populations, with status and action."""
    b = baseline.select(F.lit(pd_col).alias("feature"), F.col(pd_col).alias("value"))
    c = current.select(F.lit(pd_col).alias("feature"), F.col(pd_col).alias("value"))
    p = stats.psi_by_group(b, c, "feature", "value", **kwargs)
    counts = attach_one_row(
        baseline.agg(F.count(F.lit(1)).alias("baseline_rows")), current.agg(F.count(F.lit(1)).alias("current_rows"))
    )
    out = attach_one_row(counts, p.select("psi"))
    return out.select(
        "baseline_rows", "current_rows", "psi", psi_status(F.col("psi")).alias("psi_status"),
        psi_action(F.col("psi")).alias("action")
    )


def feature_psi(baseline: DataFrame, current: DataFrame, features: list[str], min_rows: int = PSI_MIN_ROWS,
                **kwargs) -> DataFrame:
    """PSI per feature (features with fewer than ``min_rows`` values on a side are left out)."""
    p = stats.psi_by_group(_long(baseline, features), _long(current, features), "feature", "value", **kwargs)
    p = p.where((F.col("n_baseline") >= min_rows) & (F.col("n_current") >= min_rows))
    return p.select(
        "feature", F.round("psi", 4).alias("psi"), psi_status(F.col("psi")).alias("status")
    ).orderBy(F.col("psi").desc(), "feature")


def ks2_features(baseline: DataFrame, current: DataFrame, features: list[str], min_rows: int = DRIFT_MIN_ROWS,
                 **kwargs) -> DataFrame:
    """Two-sample KS statistic and p-value per feature."""
    return stats.ks_two_sample(_long(baseline, features), _long(current, features), "feature", "value", min_rows, **kwargs)


def drift_report(baseline: DataFrame, current: DataFrame, features: list[str], min_rows: int = DRIFT_MIN_ROWS,
                 **kwargs) -> DataFrame:
    """PSI and two-sample KS per feature with status and alert; sparse features are INSUFFICIENT_DATA."""
    b, c = _long(baseline, features), _long(current, features)
    j = stats.stability_by_group(b, c, "feature", "value", min_rows, **kwargs)
    enough = (F.col("n_baseline") >= min_rows) & (F.col("n_current") >= min_rows)
    out = j.select(
        "feature",
        F.when(enough, F.round("psi", 4)).otherwise(F.lit(0.0)).alias("psi"),
        F.when(enough, psi_status(F.col("psi"))).otherwise(F.lit("INSUFFICIENT_DATA")).alias("status"),
        F.when(enough, F.round("ks_stat", 4)).alias("ks_stat"),
        F.when(enough, F.round("ks_pval", 4)).alias("ks_pval"),
        F.when(enough, (F.col("psi") > 0.20) | F.coalesce(F.col("ks_pval") < 0.05, F.lit(False))).otherwise(F.lit(False)).alias(
            "alert"
        ),
    )
    return out.orderBy(F.col("psi").desc(), "feature")


def top_drifting(drift: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rows of a drift report in its order, ranked."""
    top = drift.orderBy(F.col("psi").desc(), "feature").limit(k)
    w = Window.orderBy(F.col("psi").desc(), "feature")  # at most k rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "psi", "status", "alert").orderBy("rank")


# ---------------------------------------------------------------- jobs

def _base(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The validation base, checkpointed: the ranking and stability passes read it several times."""
    return checkpointed(validation_base(Feeds(spark, feeds_dir)))


def validation_base_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Labelled loans with the bureau-based stand-in probability."""
    return validation_base(Feeds(spark, feeds_dir))


def pd_to_score_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return scores(_base(spark, feeds_dir))


def score_band_strict_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return banded(scores(_base(spark, feeds_dir)))


def score_band_contiguous_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return banded(scores(_base(spark, feeds_dir)), contiguous=True)


def band_distribution_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    s = scores(_base(spark, feeds_dir))
    return band_distribution(banded(s), s)


def approval_summary_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return approval_summary(banded(scores(_base(spark, feeds_dir))))


def roc_points_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return roc_points(_base(spark, feeds_dir))


def auc_gini_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return auc_gini(_base(spark, feeds_dir))


def ks_statistic_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return ks_statistic(_base(spark, feeds_dir))


def lift_table_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return stats.lift_table(_base(spark, feeds_dir), "label", "pd", "loan_id")


def peak_decile_ks_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return peak_decile_ks(stats.lift_table(_base(spark, feeds_dir), "label", "pd", "loan_id"))


def ks_decile_table_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return stats.ks_decile_table(_base(spark, feeds_dir), "label", "pd", "loan_id")


def confusion_matrix_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return confusion_matrix(_base(spark, feeds_dir))


def classification_report_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return classification_report(confusion_matrix(_base(spark, feeds_dir)))


def score_psi_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    b, c = split_by_date(_base(spark, feeds_dir))
    return score_psi(b, c)


def feature_psi_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    b, c = split_by_date(_base(spark, feeds_dir))
    return feature_psi(b, c, MONITORED_FEATURES)


def ks2_features_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    b, c = split_by_date(_base(spark, feeds_dir))
    return ks2_features(b, c, MONITORED_FEATURES)


def drift_report_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    b, c = split_by_date(_base(spark, feeds_dir))
    return drift_report(b, c, MONITORED_FEATURES)


def top_drifting_features_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    b, c = split_by_date(_base(spark, feeds_dir))
    return top_drifting(drift_report(b, c, MONITORED_FEATURES))


def standardise_features_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    base = _base(spark, feeds_dir)
    return prep.standardise(base, ["bureau_score", "sanction_amount", "interest_rate", "tenure_months"], ["loan_id"])


def _mob_labels(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return target_mob_window(f.dpd_history, f.settlement_cases, f.write_off_data).select("loan_id", "target_default")


def stratified_split_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return prep.stratified_split(_mob_labels(spark, feeds_dir), "loan_id", "target_default").select(
        "loan_id", "target_default", "split"
    )


def cv_folds_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    split = prep.stratified_split(_mob_labels(spark, feeds_dir), "loan_id", "target_default")
    train = split.where(F.col("split") == "train").select("loan_id", "target_default")
    return prep.stratified_folds(train, "loan_id", "target_default").select("loan_id", "target_default", "fold")


def class_weights_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return prep.class_weights(_mob_labels(spark, feeds_dir), "target_default")
