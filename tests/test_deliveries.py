"""Feeds as files and folders, sets without values, features before the label, and collection reports.

All rows are made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lendlake.operators import stats
from lendlake.plans import collections, validation
from lendlake.plans.dataset import NON_FEATURES, labelled_master
from lendlake.sources.catalog import Feeds
from lendlake.streaming.applications import window_start
from lendlake.streaming.repayments import run_bounce_monitor
from lendlake.streaming.upserts import merge_feed_incrementally

KEYS = ["loan_id", "month_end_date"]


def test_streams_read_a_feed_as_one_file_or_as_a_folder(spark, tmp_path):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for feed in ("dpd_history", "repayment_transactions"):
        spark.read.parquet(f"{source}/{feed}.parquet").repartition(3).write.parquet(str(tmp_path / f"{feed}.parquet"))
        spark.range(3).write.parquet(str(tmp_path / f"{feed}_old.parquet"))
    whole = merge_feed_incrementally(spark, source, "dpd_history", KEYS)
    parts = merge_feed_incrementally(spark, str(tmp_path), "dpd_history", KEYS)
    assert whole.count() > 0 and whole.select(*KEYS, "dpd").exceptAll(parts.select(*KEYS, "dpd")).count() == 0 == parts.count() - whole.count()
    assert set(run_bounce_monitor(spark, source).collect()) == set(run_bounce_monitor(spark, str(tmp_path)).collect())


def test_windows_start_on_dates(spark):
    days = spark.createDataFrame([(dt.date(2019, 1, 1),), (dt.date(2019, 1, 30),), (dt.date(2019, 1, 31),), (dt.date(2018, 12, 31),)], "d date")
    starts = [r[0] for r in days.select(window_start(F.col("d"))).collect()]
    assert starts == [dt.date(2019, 1, 1), dt.date(2019, 1, 1), dt.date(2019, 1, 31), dt.date(2018, 12, 2)]


def test_drift_of_features_without_values(spark):
    names = ["both", "no_current", "no_baseline", "none"]
    schema = ", ".join(f"{x} double" for x in names)
    old = spark.createDataFrame([(float(i), float(i), None, None) for i in range(20)], schema)
    new = spark.createDataFrame([(float(i), None, float(i), None) for i in range(20)], schema)
    report = {r.feature: r for r in validation.drift_report(old, new, names).collect()}
    assert {k: r.status for k, r in report.items()} == {"both": "STABLE", **dict.fromkeys(names[1:], "INSUFFICIENT_DATA")}
    assert {r.feature: r.ks_stat for r in validation.ks2_features(old, new, names).collect()} == {"both": 0.0, **dict.fromkeys(names[1:])}
    assert [r.feature for r in validation.feature_psi(old, new, names).collect()] == ["both"]
    assert stats.psi_by_group(old.limit(0).select(F.lit("x").alias("g"), "both"), new.limit(0).select(F.lit("x").alias("g"), "both"), "g", "both").count() == 0


def test_features_do_not_see_the_label_window(spark):
    class Late(Feeds):
        """The feeds with every month after the sixth at 200 days past due."""

        def __getattr__(self, feed):
            rows = super().__getattr__(feed)
            return rows.withColumn("dpd", F.when(F.col("mob") > 6, 200).otherwise(F.col("dpd"))) if feed == "dpd_history" else rows

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plain, late = labelled_master(Feeds(spark, folder)), labelled_master(Late(spark, folder))
    inputs = ["loan_id", *(c for c in plain.columns if c not in NON_FEATURES)]
    assert plain.select(*inputs).exceptAll(late.select(*inputs)).count() == 0
    assert late.agg(F.avg("target_default")).first()[0] > plain.agg(F.avg("target_default")).first()[0]


def test_disbursements_and_latest_tranche(spark):
    day = dt.date(2024, 1, 1)
    loans = spark.createDataFrame([(i, 100, day) for i in range(1, 7)], "loan_id long, sanction_amount long, load_date date")
    rows = [(1, 1, 60), (1, 2, 40), (2, 1, 50), (3, 1, 120), (4, 2, 100), (5, 1, None), (9, 1, 5)]
    tranches = spark.createDataFrame([(a, b, day, c, day) for a, b, c in rows] * 2 + [(1, 2, day, 1, dt.date(2023, 1, 1))], "loan_id long, disbursement_tranche_no int, disbursement_date date, disbursed_amount long, load_date date")
    found = {r.loan_id: r.status for r in collections.disbursement_reconciliation(loans, tranches).collect()}
    assert found == {1: "FULL", 2: "PARTIAL", 3: "OVER", 4: "INCOMPLETE", 5: "INCOMPLETE", 6: "NOT_DISBURSED", 9: "UNKNOWN_LOAN"}
    latest = {r.loan_id: (r.disbursement_tranche_no, r.disbursed_amount) for r in collections.latest_tranche_per_loan(tranches).collect()}
    assert latest[1] == (2, 40) and len(latest) == 6


def test_roll_rates_bridge_no_gap(spark):
    rows = [(1, 1, 0), (1, 2, 31), (1, 4, 95), (2, 1, 0), (2, 2, 0), (3, 1, None), (3, 2, 5)]
    history = spark.createDataFrame([(a, dt.date(2024, m, 28), d, dt.date(2024, 6, 1)) for a, m, d in rows], "loan_id long, month_end_date date, dpd int, load_date date")
    found = {tuple(r)[:4]: r.roll_rate for r in collections.dpd_roll_rates(history).collect()}
    month = dt.date(2024, 2, 1)
    assert found == {(month, "0", "30-59", 1): 0.5, (month, "0", "0", 1): 0.5, (month, "UNKNOWN", "1-29", 1): 1.0}


def test_collections_add_up(spark):
    day = dt.date(2024, 1, 20)
    loans = spark.createDataFrame([(1, "PL", day), (2, "PL", day)], "loan_id long, product_code string, load_date date")
    history = spark.createDataFrame([(1, day, 100, day), (2, day, 100, day)], "loan_id long, month_end_date date, emi_due long, load_date date")
    paid = [(1, 1, " emi", 100, False), (1, 1, " emi", 100, False), (2, 2, "EMI", 30, None), (3, 2, "EMI", 70, True), (4, 7, "EMI", 9, False), (5, 1, "Part Prepayment", 50, False)]
    rows = spark.createDataFrame([(a, b, day, c, d, e) for a, b, c, d, e in paid], "txn_id long, loan_id long, txn_date date, txn_type string, txn_amount long, bounce_flag boolean")
    found = {r.product_code: tuple(r)[2:] for r in collections.emi_collection_by_month(loans, history, rows).collect()}
    assert found == {"PL": (2, 200, 130, 0, 1, 70, 65.0), None: (0, 0, 0, 9, 0, 0, None)}


def test_band_migration_counts_both_runs(spark):
    first, second = dt.date(2024, 1, 31), dt.date(2024, 3, 31)
    rows = [(1, first, 800.0), (2, first, 749.5), (3, first, 600.0), (1, second, 700.0), (2, second, None), (4, second, 560.0)]
    runs = spark.createDataFrame([(a, d, "m", s, d) for a, d, s in rows], "loan_id long, run_date date, model_version string, score double, load_date date")
    found = {tuple(r)[3:] for r in collections.scored_band_migration(runs).collect()}
    assert found == {("A1", "A2", 1, 1.0), ("D", "D", 1, 1.0), ("B2", None, 1, 1.0), (None, "C", 1, 1.0)}
