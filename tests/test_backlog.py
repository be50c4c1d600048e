"""A backlog of deliveries goes through a stream in one batch.  All rows are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from lendlake.streaming import applications
from lendlake.streaming.feeds import STATE_STORE
from lendlake.streaming.repayments import run_bounce_monitor
from lendlake.streaming.streaks import run_streak_monitor
from lendlake.streaming.upserts import merge_feed_incrementally

from made_up_feeds import rows

DAY = dt.date(2024, 1, 31)


def deliver(spark, folder, feed, *files):
    for given in files:
        rows(spark, feed, *given).coalesce(1).write.mode("append").parquet(f"{folder}/{feed}.parquet")


def batches(out):
    return len([x for x in os.listdir(f"{out}/_checkpoint/commits") if x.isdigit()])


def payments(*ids):
    return [dict(txn_id=i, loan_id=1, txn_type="EMI", txn_date=DAY, txn_amount=D(i), payment_mode="upi", bounce_flag=True, load_date=DAY) for i in ids]


def test_bounce_monitor_takes_a_backlog_in_one_batch(spark, tmp_path):
    feeds, out, by_file = (str(tmp_path / x) for x in ("feeds", "out", "by_file"))
    found = lambda df: [(r.txns, r.bounced_amount) for r in df.collect()]
    deliver(spark, feeds, "repayment_transactions", payments(1, 2), payments(2, 3), payments(4))
    assert found(run_bounce_monitor(spark, feeds, out)) == [(4, 10)] and batches(out) == 1
    assert found(run_bounce_monitor(spark, feeds, by_file, files_per_batch=1)) == [(4, 10)] and batches(by_file) == 3
    deliver(spark, feeds, "repayment_transactions", payments(1, 5))  # the first one is sent again
    assert found(run_bounce_monitor(spark, feeds, out)) == [(5, 15)] and batches(out) == 2
    assert spark.conf.get(STATE_STORE, None) is None
    assert any(x.endswith(".zip") for _, _, names in os.walk(f"{out}/_checkpoint/state") for x in names)  # kept by RocksDB


def test_streak_monitor_takes_a_backlog_in_one_batch(spark, tmp_path):
    feeds, out, by_file = (str(tmp_path / x) for x in ("feeds", "out", "by_file"))
    found = lambda df: [(r.first_txn_id, r.bounces, r.bounced_amount) for r in df.collect()]
    deliver(spark, feeds, "repayment_transactions", payments(1, 4), payments(2, 4), payments(3))
    assert found(run_streak_monitor(spark, feeds, out)) == [(1, 4, 10)] and batches(out) == 1
    assert found(run_streak_monitor(spark, feeds, by_file, files_per_batch=1)) == [(1, 4, 10)] and batches(by_file) == 3


def test_upsert_takes_a_backlog_in_one_batch(spark, tmp_path):
    feeds, out = str(tmp_path / "feeds"), str(tmp_path / "out")
    version = lambda dpd, day: [dict(loan_id=1, month_end_date=DAY, dpd=dpd, load_date=dt.date(2024, 2, day))]
    merged = lambda: [r.dpd for r in merge_feed_incrementally(spark, feeds, "dpd_history", ["loan_id", "month_end_date"], out).collect()]
    deliver(spark, feeds, "dpd_history", version(5, 1), version(30, 3), version(9, 2))
    assert merged() == [30] and batches(out) == 1
    deliver(spark, feeds, "dpd_history", version(60, 4))
    assert merged() == [60] and batches(out) == 2


def test_application_scoring_takes_a_backlog_in_one_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(applications, "ensure_models", lambda *_: "")
    monkeypatch.setattr(applications, "load_gbm", lambda *_: (None, []))
    monkeypatch.setattr(applications, "score_with_gbm", lambda model, features, df, keep: df.select(*keep, F.lit(0.5).alias("pd")))
    feeds, out = str(tmp_path / "feeds"), str(tmp_path / "out")
    sent = lambda *ids: [dict(application_id=i, customer_id=i, application_date=DAY, load_date=DAY) for i in ids]
    deliver(spark, feeds, "income_documents", [])
    deliver(spark, feeds, "bureau_cibil", [])
    deliver(spark, feeds, "application_form", sent(1, 2), sent(2, 3), sent(4))
    assert [(r.applications, r.avg_pd) for r in applications.run_application_scoring(spark, feeds, out).collect()] == [(4, 0.5)]
    assert batches(out) == 1
