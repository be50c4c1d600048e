"""Probability-of-default models with Spark ML: training, validation, scoring, persistence.

Gradient-boosted trees (300 trees, depth 5, learning rate 0.05, subsample 0.8, at least 15 rows per
leaf, early stopping on a 10 % validation share) and an L2 logistic regression (C = 0.1, balanced
class weights) on inputs standardised with train means and population deviations.  Models, scaler
statistics, the ordered feature list and the metrics record are saved under one model folder.
"""

from __future__ import annotations

import hashlib
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.columns import validation_ks_status
from lendlake.functions.scoring import band_attributes, band_strict, pd_to_score
from lendlake.operators import prep, stats
from lendlake.plans.dataset import build_model_dataset, feature_columns
from lendlake.operators.joins import attach_one_row
from lendlake.plans.validation import band_distribution, confusion_matrix
from lendlake.session import checkpointed, run_folder, work_dir
from lendlake.sources.catalog import Feeds

SEED = 42
LABEL = "target_default"
ID = "loan_id"
AUC_GATE = 0.70
GBT_PARAMS = dict(
    maxIter=300, maxDepth=5, stepSize=0.05, subsamplingRate=0.8, minInstancesPerNode=15,
    validationTol=1e-4, seed=SEED, featureSubsetStrategy="all",
)
LOGISTIC_C = 0.1
LOGISTIC_TOL = 1e-4
VALIDATION_SHARE = 0.1
CV_FOLDS = 5


# ---------------------------------------------------------------- storage

def model_folder(spark: SparkSession, feeds_dir: str) -> str:
    """The model folder for a feeds folder, below the shared work folder."""
    key = hashlib.sha1(os.path.abspath(feeds_dir).encode()).hexdigest()[:16]
    return os.path.join(work_dir(spark), "models", key)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def save_feature_list(spark: SparkSession, features: list[str], folder: str) -> None:
    rows = [(i, f) for i, f in enumerate(features)]
    spark.createDataFrame(rows, "position int, feature string").coalesce(1).write.mode("overwrite").json(
        os.path.join(folder, "feature_list")
    )


def load_feature_list(spark: SparkSession, folder: str) -> list[str]:
    rows = spark.read.schema("position int, feature string").json(os.path.join(folder, "feature_list")).collect()
    return [r["feature"] for r in sorted(rows, key=lambda r: r["position"])]


def save_record(df: DataFrame, folder: str, name: str) -> None:
    df.coalesce(1).write.mode("overwrite").json(os.path.join(folder, name))


# ---------------------------------------------------------------- helpers

def probability(pred: DataFrame, out: str = "pd") -> DataFrame:
    """Probability of the default class from a fitted classifier's output."""
    return pred.withColumn(out, vector_to_array(F.col("probability"))[1])


def align_features(df: DataFrame, features: list[str]) -> DataFrame:
    """Add every listed feature as double; a feature absent from the input counts as 0."""
    cols = set(df.columns)
    extra = [F.col(c).cast("double").alias(c) if c in cols else F.lit(0.0).alias(c) for c in features]
    keep = [c for c in df.columns if c not in set(features)]
    return df.select(*keep, *extra)


def gbt_pipeline(features: list[str]) -> Pipeline:
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol=LABEL, featuresCol="features", validationIndicatorCol="is_validation", **GBT_PARAMS)
    return Pipeline(stages=[assembler, gbt])


def with_validation_indicator(df: DataFrame, share: float = VALIDATION_SHARE) -> DataFrame:
    """Mark a seeded, id-determined share of rows as the early-stopping validation set."""
    u = (F.xxhash64(F.col(ID), F.lit(SEED), F.lit("validation")) % 1000000).cast("double") / 1000000.0
    return df.withColumn("is_validation", F.abs(u) < share)


def fit_gbt(train: DataFrame, features: list[str]) -> PipelineModel:
    """Fit the boosted trees on no more parts than there are cores, since every level of every tree passes over all parts."""
    cores = train.sparkSession.sparkContext.defaultParallelism
    if train.rdd.getNumPartitions() > cores:
        train = train.repartition(cores)
    return gbt_pipeline(features).fit(with_validation_indicator(train))


def fit_logistic(train: DataFrame, features: list[str]) -> tuple[PipelineModel, DataFrame]:
    """Balanced-weight L2 logistic regression on train-standardised inputs; returns model and scaler stats."""
    n = train.count()
    weights = prep.class_weights(train, LABEL).select(F.col(LABEL), F.col("weight").alias("class_weight"))
    scaler = train.agg(
        *[F.avg(F.col(c)).alias(f"mean_{i}") for i, c in enumerate(features)],
        *[F.stddev_pop(F.col(c)).alias(f"std_{i}") for i, c in enumerate(features)],
    )
    z = standardise_with(train, features, scaler).join(F.broadcast(weights), LABEL)
    assembler = VectorAssembler(inputCols=[f"z_{c}" for c in features], outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(
        labelCol=LABEL, featuresCol="features", weightCol="class_weight", regParam=1.0 / (LOGISTIC_C * max(n, 1)),
        elasticNetParam=0.0, standardization=False, maxIter=1000, tol=LOGISTIC_TOL,
    )
    return Pipeline(stages=[assembler, lr]).fit(z), scaler


def standardise_with(df: DataFrame, features: list[str], scaler: DataFrame) -> DataFrame:
    """z-scores from saved means and population deviations (0 when the deviation is 0)."""
    j = attach_one_row(df, scaler)
    z = [
        F.when(F.col(f"std_{i}") == 0, F.lit(0.0))
        .otherwise((F.col(c) - F.col(f"mean_{i}")) / F.col(f"std_{i}"))
        .alias(f"z_{c}")
        for i, c in enumerate(features)
    ]
    return j.select(*df.columns, *z)


def auc_of(scored: DataFrame, pd_col: str = "pd") -> float | None:
    return stats.auc_from_roc(stats.roc_points(scored, LABEL, pd_col)).first()["auc"]


# ---------------------------------------------------------------- training

def train_pd_models(spark: SparkSession, table: DataFrame, folder: str, cv: bool = True) -> DataFrame:
    """Fit both models on the 80 % split, report test AUC / Gini / CV AUC, save every artefact."""
    return fit_and_save(spark, table, folder, cv)[1]


def fit_and_save(spark: SparkSession, table: DataFrame, folder: str, cv: bool = True) -> tuple[PipelineModel, DataFrame]:
    """Train, evaluate and save both models; returns the in-memory boosted trees and the metrics."""
    features = feature_columns(table)
    table = checkpointed(align_features(table, features))
    split = checkpointed(prep.stratified_split(table, ID, LABEL, 0.2, SEED))
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    n_train, n_test = train.count(), test.count()

    # the fits don't need each other; side by side, one's short stages fill the cores that another's leave idle
    with ThreadPoolExecutor(max_workers=2) as pool:
        logistic = pool.submit(fit_logistic, train, features)
        folds = pool.submit(cross_validated_auc, train, features) if cv else None
        gbm = fit_gbt(train, features)
        lr, scaler = logistic.result()
        cv_auc = folds.result() if folds else None
    gbm_auc = auc_of(probability(gbm.transform(test)))
    lr_auc = auc_of(probability(lr.transform(standardise_with(test, features, scaler))))

    gbm.write().overwrite().save(os.path.join(folder, "gbm"))
    lr.write().overwrite().save(os.path.join(folder, "logistic"))
    scaler.write.mode("overwrite").parquet(os.path.join(folder, "scaler"))
    save_feature_list(spark, features, folder)
    split.select(ID, LABEL, "split").write.mode("overwrite").parquet(os.path.join(folder, "split"))

    rows = [
        ("gbm", n_train, n_test, gbm_auc, None if gbm_auc is None else 2 * gbm_auc - 1, cv_auc,
         gbm_auc is not None and gbm_auc >= AUC_GATE),
        ("logistic", n_train, n_test, lr_auc, None if lr_auc is None else 2 * lr_auc - 1, None,
         lr_auc is not None and lr_auc >= AUC_GATE),
    ]
    metrics = spark.createDataFrame(
        rows, "model string, train_rows bigint, test_rows bigint, auc double, gini double, cv_auc double, gate_passed boolean"
    )
    save_record(metrics, folder, "metrics")
    return gbm, metrics


def cross_validated_auc(train: DataFrame, features: list[str], k: int = CV_FOLDS) -> float | None:
    """Mean test-fold AUC of the boosted trees over k stratified folds of the train part."""
    folds = checkpointed(prep.stratified_folds(train.drop("split"), ID, LABEL, k, SEED))

    def fold_auc(fold: int) -> float | None:
        model = fit_gbt(folds.where(F.col("fold") != fold), features)
        return auc_of(probability(model.transform(folds.where(F.col("fold") == fold))))

    # the k fits are independent Spark jobs; submitting them together lets the scheduler overlap them
    with ThreadPoolExecutor(max_workers=k) as pool:
        aucs = [a for a in pool.map(fold_auc, range(k)) if a is not None]
    return sum(aucs) / len(aucs) if aucs else None


def ensure_models(spark: SparkSession, feeds_dir: str, cv: bool = False, table: DataFrame | None = None) -> str:
    """The model folder of a feeds folder, training and saving the models first when absent.

    ``table`` is the modelling table of that folder, if the caller has built it already."""
    folder = model_folder(spark, feeds_dir)
    if not _exists(spark, os.path.join(folder, "metrics", "_SUCCESS")):
        train_pd_models(spark, build_model_dataset(Feeds(spark, feeds_dir)) if table is None else table, folder, cv=cv)
    return folder


def load_gbm(spark: SparkSession, folder: str) -> tuple[PipelineModel, list[str]]:
    return PipelineModel.load(os.path.join(folder, "gbm")), load_feature_list(spark, folder)


def score_with_gbm(model: PipelineModel, features: list[str], df: DataFrame, keep: list[str]) -> DataFrame:
    """Probability of default of every row, features aligned to the saved list."""
    aligned = align_features(df, features)
    pred = probability(model.transform(aligned))
    return pred.select(*keep, "pd")


# ---------------------------------------------------------------- jobs

def train_pd_models_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Train both models on the modelling table, save them and return the metrics rows."""
    folder = model_folder(spark, feeds_dir)
    return train_pd_models(spark, build_model_dataset(Feeds(spark, feeds_dir)), folder, cv=True)


def feature_importance_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Importance of every listed feature in the saved boosted-trees model, ranked."""
    folder = ensure_models(spark, feeds_dir)
    model, features = load_gbm(spark, folder)
    importances = model.stages[-1].featureImportances.toArray().tolist()
    total = sum(importances)
    rows = [(f, (v / total) if total > 0 else 0.0) for f, v in zip(features, importances)]
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    out = spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(ranked)], "feature string, importance double, rank int")
    out.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "feature_importance"))
    return out


def score_portfolio(spark: SparkSession, feeds_dir: str, table: DataFrame | None = None) -> DataFrame:
    """Score the modelling table with the saved model: pd, score, band and policy limits."""
    built = build_model_dataset(Feeds(spark, feeds_dir)) if table is None else None
    folder = ensure_models(spark, feeds_dir, table=built)
    model, features = load_gbm(spark, folder)
    table = built if table is None else table
    p = score_with_gbm(model, features, table, [ID])
    score = pd_to_score(F.col("pd"))
    out = p.select(ID, F.round("pd", 6).alias("pd_rounded"), "pd", score.alias("score")).withColumn(
        "band", band_strict(F.col("score"))
    )
    return out.select(ID, F.col("pd_rounded").alias("pd"), "score", "band", *band_attributes(F.col("band")))


def score_portfolio_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Score every loan, write the scored portfolio by band and its band distribution."""
    scored = checkpointed(score_portfolio(spark, feeds_dir))
    out = run_folder(spark, "scored_portfolio")
    scored.write.mode("overwrite").partitionBy("band").parquet(os.path.join(out, "scored"))
    band_distribution(scored, scored).write.mode("overwrite").parquet(os.path.join(out, "band_distribution"))
    return scored


def model_save_load_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Fit and save both models, scaler and feature list; reload in a new session and score with both.

    Returns pd_before (in-memory boosted trees) and pd_after (reloaded) for every loan.
    """
    table = checkpointed(build_model_dataset(Feeds(spark, feeds_dir)))
    folder = run_folder(spark, "model_save_load")
    model, _ = fit_and_save(spark, table, folder, cv=False)
    features = feature_columns(table)
    before = score_with_gbm(model, features, table, [ID]).withColumnRenamed("pd", "pd_before")
    reloaded, reloaded_features = load_gbm(spark.newSession(), folder)
    if reloaded_features != features:
        raise ValueError("reloaded feature list differs from the saved one")
    after = score_with_gbm(reloaded, reloaded_features, table, [ID]).withColumnRenamed("pd", "pd_after")
    return before.join(after, ID).select(ID, "pd_before", "pd_after")


def validate_pd_model_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Validation record of the saved boosted trees on its test split: AUC, KS, confusion, lift."""
    table = build_model_dataset(Feeds(spark, feeds_dir))
    folder = ensure_models(spark, feeds_dir, table=table)
    model, features = load_gbm(spark, folder)
    split = spark.read.parquet(os.path.join(folder, "split")).where(F.col("split") == "test").select(ID)
    test = checkpointed(score_with_gbm(model, features, table.join(split, ID), [ID, LABEL]))
    roc = stats.roc_points(test, LABEL, "pd")
    auc = stats.auc_from_roc(roc)
    ks = stats.ks_from_roc(roc)
    cm = confusion_matrix(test, LABEL, "pd").agg(
        *[
            F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("loans")).otherwise(0)).alias(n)
            for n, a, p in (("tn", 0, 0), ("fp", 0, 1), ("fn", 1, 0), ("tp", 1, 1))
        ]
    )
    lift = stats.lift_table(test, LABEL, "pd", ID).agg(
        F.array_sort(F.collect_list(F.struct("decile", "n", "bads", "goods", "bad_rate_pct", "lift", "cum_bad_pct",
                                             "cum_good_pct", "ks_pct"))).alias("lift")
    )
    record = attach_one_row(attach_one_row(attach_one_row(auc, ks), cm), lift).select(
        "auc",
        "gini",
        "ks",
        validation_ks_status(F.col("ks")).alias("ks_status"),
        F.when(F.col("auc") >= AUC_GATE, "PASS").otherwise("REVIEW").alias("auc_status"),
        *[F.col(c).cast("long").alias(c) for c in ("tn", "fp", "fn", "tp")],
        "lift",
    )
    record = checkpointed(record)
    save_record(record, folder, "validation_report")
    save_record(
        record.select(
            F.lit("gbm").alias("model"), "auc", "gini", "ks", "ks_status", "auc_status",
            F.lit(len(features)).alias("features"), F.current_timestamp().alias("validated_at"),
        ),
        folder,
        "model_metadata",
    )
    return record
