"""Kept current tables against a plain replay of the deliveries.  The small rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lendlake.plans.current import upsert_loan_master_job
from lendlake.plans.dataset import model_features
from lendlake.sources import kept
from lendlake.sources.catalog import Feeds


def replay(rows, keys):
    """(load_date -> delivered, inserted, changed, unchanged, table_rows) by applying one delivery after the other."""
    table, log = {}, {}
    for date in sorted({r.load_date for r in rows}):
        now = {tuple(r[k] for k in keys): {c: v for c, v in r.asDict().items() if c != "load_date"} for r in rows if r.load_date == date}
        new = sum(k not in table for k in now)
        changed = sum(k in table and table[k] != v for k, v in now.items())
        table |= now
        log[date] = (len(now), new, changed, len(now) - new - changed, len(table))
    return log


def logged(log):
    return {(r.table_name, r.load_date): tuple(r)[2:] for r in log.collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_log_equals_a_replay_of_the_deliveries(spark, request, folder):
    feeds_dir = request.getfixturevalue(folder)
    feeds = Feeds(spark, feeds_dir)
    want = {(feed, date): counts for feed, keys in kept.KEPT_KEYS.items() for date, counts in replay(getattr(feeds, feed).collect(), keys).items()}
    assert logged(kept.delivery_change_log_job(spark, feeds_dir)) == want


def test_several_runs_equal_one_and_repeats_change_nothing(spark, sf001, tmp_path):
    feeds = Feeds(spark, sf001)
    for feed in ("loan_master", "dpd_history"):
        rows, middle = getattr(feeds, feed), F.lit(dt.date(2022, 3, 1))
        kept.keep_feed(spark, f"{tmp_path}/one", feed, rows)
        for part in (rows.where(F.col("load_date") < middle), rows.where(F.col("load_date") >= middle), rows.where(F.col("load_date") < middle), rows):
            kept.keep_feed(spark, f"{tmp_path}/many", feed, part)
        one, many = (kept.current_table(spark, f"{tmp_path}/{x}", feed) for x in ("one", "many"))
        assert one.count() == many.count() > 0 == one.exceptAll(many).count()
        backwards = [kept.keep_feed(spark, f"{tmp_path}/back", feed, p) for p in (rows.where(F.col("load_date") >= middle), rows.where(F.col("load_date") < middle))][-1]
        assert one.count() == backwards.count() and one.exceptAll(backwards).count() == 0
    assert logged(kept.change_log(spark, f"{tmp_path}/one")) == logged(kept.change_log(spark, f"{tmp_path}/many"))


def test_only_touched_months_are_written(spark, tmp_path):
    row = lambda month, dpd, loaded: (1, dt.date(2024, month, 28), dpd, dt.date(2024, loaded, 1))
    schema = "loan_id long, month_end_date date, dpd int, load_date date"
    for rows in ([row(1, 0, 2), row(2, None, 3), row(2, None, 3)], [row(2, None, 4)], [row(2, 5, 5), row(3, 1, 5)], []):
        kept.apply_deliveries(spark, str(tmp_path), spark.createDataFrame(rows, schema), ["loan_id", "month_end_date"], "month_end_date")
    runs = kept.complete_runs(spark, str(tmp_path))
    newest = {part: path.split("/run=")[1][:6] for part, path in kept.part_folders(spark, str(tmp_path)).items()}
    assert len(runs) == 4 and newest == {"part=2024-01": "000001", "part=2024-02": "000003", "part=2024-03": "000003"}
    assert [tuple(r) for r in kept.read_log(spark, str(tmp_path)).orderBy("load_date").collect()] == [
        (dt.date(2024, 2, 1), 1, 1, 0, 0), (dt.date(2024, 3, 1), 1, 1, 0, 0), (dt.date(2024, 4, 1), 1, 0, 0, 1), (dt.date(2024, 5, 1), 2, 1, 1, 0)]


def test_an_interrupted_run_does_not_count(spark, sf001, tmp_path):
    loans = Feeds(spark, sf001).loan_master
    kept.keep_feed(spark, str(tmp_path), "loan_master", loans.limit(10))
    os.makedirs(tmp_path / "loan_master/run=000002-x/rows/newest=true/part=all")
    assert upsert_loan_master_job(spark, sf001, str(tmp_path)).count() == loans.select("loan_id").distinct().count()


def test_jobs_read_kept_tables_in_place_of_deliveries(spark, sf001, tmp_path):
    kept.delivery_change_log_job(spark, sf001, str(tmp_path))
    raw, tables = model_features(Feeds(spark, sf001)), model_features(kept.KeptFeeds(spark, sf001, str(tmp_path)))
    assert raw.count() == tables.count() > 0 == raw.exceptAll(tables).count()
