"""Features as known on a date, and the backtest over them.  All rows and changes are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendlake.operators.asof import latest_known
from lendlake.plans import observation
from lendlake.plans.dataset import NON_FEATURES, modelling_dataset
from lendlake.sources.catalog import Feeds


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def test_latest_known_record(spark):
    points = spark.createDataFrame([(1, day(5)), (1, day(5)), (1, day(1)), (2, day(9)), (3, day(9)), (1, None)], "k int, at date")
    records = spark.createDataFrame(
        [(1, day(5), 10, None), (1, day(5), 11, 7), (1, day(6), 12, 1), (1, None, 13, 1), (2, day(2), 14, 1), (2, day(3), None, None)], "k int, d date, v int, w int")
    found = latest_known(points, records, "k", "at", "d", [F.col("v").desc_nulls_last()])
    assert {(r.k, r["at"]): (r.d, r.v, r.w) for r in found.collect()} == {
        (1, day(5)): (day(5), 11, 7), (1, day(1)): (None, None, None), (2, day(9)): (day(3), None, None), (3, day(9)): (None, None, None), (1, None): (None, None, None)}
    assert latest_known(points.limit(0), records, "k", "at", "d", [F.lit(1)]).count() == 0
    assert latest_known(points, records.limit(0), "k", "at", "d", [F.lit(1)]).where("d is null").count() == 5


class LaterRecords(Feeds):
    """The feeds with further records of every customer and loan, all dated or delivered in 2030."""

    def __getattr__(self, feed):
        rows, late = super().__getattr__(feed), F.lit(dt.date(2030, 1, 1))
        changes = {
            "dpd_history": {"load_date": late, "dpd": F.lit(900)},
            "bureau_cibil": {"bureau_pull_date": late, "bureau_score": F.lit(300)},
            "application_form": {"application_date": late, "application_id": -F.col("application_id"), "foir": F.lit(9).cast("decimal(6,4)")},
            "repayment_transactions": {"txn_date": late, "txn_id": -F.col("txn_id"), "bounce_flag": F.lit(True)},
        }
        return rows.union(rows.withColumns(changes[feed])) if feed in changes else rows


def test_later_records_change_only_the_label(spark, sf001):
    plain, late = (observation.observation_date_features(kind(spark, sf001)) for kind in (Feeds, LaterRecords))
    known = [c for c in plain.columns if c != "target_default"]
    assert plain.select(known).exceptAll(late.select(known)).count() == 0 == plain.count() - late.count()
    assert late.agg(F.avg("target_default")).first()[0] == 1.0


def test_modelling_view_ends_its_history_at_observation(spark, sf001):
    class Worse(Feeds):
        """The feeds with every month after its loan's observation date at 900 days past due."""

        def __getattr__(self, feed):
            rows = super().__getattr__(feed)
            if feed != "dpd_history":
                return rows
            seen = observation.current_loans(super().__getattr__("loan_master")).select("loan_id", F.add_months("disbursement_date", 6).alias("seen"))
            return rows.join(seen, "loan_id", "left").withColumn("dpd", F.when(F.col("month_end_date") > F.col("seen"), 900).otherwise(F.col("dpd"))).select(rows.columns)

    plain, worse = (modelling_dataset(kind(spark, sf001)) for kind in (Feeds, Worse))
    inputs = ["loan_id", *(c for c in plain.columns if c not in NON_FEATURES)]
    assert plain.count() > 0 == plain.select(inputs).exceptAll(worse.select(inputs)).count()
    assert worse.where("target_default = 0").count() == 0


def test_backtest_learns_nothing_from_the_tested_year(spark, sf001):
    table = observation.checkpointed(observation.observation_date_features(Feeds(spark, sf001)))
    turned = table.withColumn("target_default", F.when(F.year("observation_date") >= 2022, 1 - F.col("target_default")).otherwise(F.col("target_default")))
    plain, other = ({r.loan_id: r.pd for r in observation.predict_year(t, 2022).collect()} for t in (table, turned))
    assert len(set(plain.values())) > 1 and plain == pytest.approx(other, abs=0)
    years = {r.test_year: r for r in observation.walk_forward_backtest(table).collect()}
    assert sum(r.test_rows for r in years.values()) == table.count()
    assert years[2019].auc is None and years[2019].train_rows == 0
    assert years[2022].train_rows == table.where("add_months(observation_date, 12) < '2022-01-01'").count()
    assert all(r.gini == pytest.approx(2 * r.auc - 1) and r.gate_passed == (r.auc >= 0.7) for r in years.values() if r.auc is not None)
    assert observation.walk_forward_backtest(table.limit(0)).count() == 0
