"""Repayment behaviour month by month, what followed it, and the portfolio's risk by state and product."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.operators.dedup import latest_per_key, newest_delivery
from lendlake.plans.current import current_customers, current_dpd, current_loans
from lendlake.sources.catalog import Feeds, feed_path

MONEY = "decimal(28,2)"
#: Calendar months after a scoring run over which its scores are judged.
HORIZONS = (3, 6, 12)


def month_number(day: str) -> Column:
    """Calendar months counted through the years, so that neighbours differ by one."""
    return F.year(day) * 12 + F.month(day)


def months_of(*dated: tuple[DataFrame, str]) -> DataFrame:
    """loan_id and ``bad``, the number of each month that holds a date of the given (rows, date column)."""
    found = [df.where(F.col(day).isNotNull()).select("loan_id", month_number(day).alias("bad")) for df, day in dated]
    return reduce(DataFrame.union, found).distinct()


def next_event(points: DataFrame, events: DataFrame) -> DataFrame:
    """``points`` (loan_id, ``number``, ...) with ``next_bad``, the loan's first event month after ``number``.

    Both are merged in one sort per loan, so no loan's rows are paired with each other."""
    columns = [c for c in points.columns if c not in ("loan_id", "number")]
    asked = points.select("loan_id", "number", F.lit(None).cast("int").alias("bad"), F.struct(F.lit(True).alias("asked"), *columns).alias("point"))
    known = events.select("loan_id", F.col("bad").alias("number"), "bad", F.lit(None).cast(asked.schema["point"].dataType).alias("point"))
    later = Window.partitionBy("loan_id").orderBy(F.col("number").desc()).rangeBetween(Window.unboundedPreceding, -1)
    merged = asked.union(known).withColumn("next_bad", F.min("bad").over(later))
    return merged.where("point is not null").select("loan_id", "number", *(f"point.{c}" for c in columns), "next_bad")


def behaviour_panel(dpd_history: DataFrame, settlement: DataFrame, write_off: DataFrame) -> DataFrame:
    """One row per loan and month: its behaviour up to then, and whether it defaults in the next twelve months.

    The outcome is null where twelve further months aren't reported yet.  Months after a row change
    nothing but its outcome."""
    number = month_number("month_end_date")
    newest = [F.col("month_end_date").desc(), F.col("load_date").desc()]
    states = latest_per_key(dpd_history.select("loan_id", "month_end_date", "load_date", "dpd", "mob", "bounce_flag", number.alias("number")), ["loan_id", "number"], newest)
    loan = Window.partitionBy("loan_id").orderBy("number")
    last = lambda months: loan.rangeBetween(1 - months, 0)
    late = F.coalesce(F.col("dpd") > 0, F.lit(False))
    # The month in which the running series of late months was last broken.
    broken = F.when(~late, F.col("number")).when(~F.lag("number").over(loan).eqNullSafe(F.col("number") - 1), F.col("number") - 1)
    described = states.withColumn("broken", broken).select(
        "loan_id", "number", F.trunc("month_end_date", "month").alias("month"), "dpd", "mob",
        F.count("*").over(last(12)).cast("int").alias("months_12m"), F.max("dpd").over(last(3)).alias("max_dpd_3m"), F.max("dpd").over(last(12)).alias("max_dpd_12m"),
        F.count_if(F.col("bounce_flag")).over(last(12)).cast("int").alias("bounces_12m"),
        (F.col("number") - F.max("broken").over(loan)).alias("delinquent_months"),
        F.max("dpd").over(loan.rangeBetween(1, 12)).alias("max_dpd_next"))
    complete = F.col("number") <= dpd_history.agg(F.max(number).alias("last")).scalar() - 12
    defaults = F.coalesce(F.col("max_dpd_next") >= 90, F.lit(False)) | F.coalesce(F.col("next_bad") <= F.col("number") + 12, F.lit(False))
    closed = months_of((settlement, "settlement_date"), (write_off, "writeoff_date"))
    return next_event(described, closed).withColumn("default_next_12m", F.when(complete, defaults.cast("int"))).drop("number", "max_dpd_next", "next_bad")


def score_run_backtest(score_runs: DataFrame, dpd_history: DataFrame, settlement: DataFrame, write_off: DataFrame) -> DataFrame:
    """How well each scoring run separated the loans that defaulted 3, 6 and 12 months on.

    Loans are counted per run and score first; scores have one decimal, so ranking a run's scores
    reads a few thousand rows, whatever the number of loans."""
    run = ["model_version", "run_date"]
    scored = newest_delivery(score_runs, [*run, "loan_id"]).select("loan_id", month_number("run_date").alias("number"), *run, "score")
    overdue = current_dpd(dpd_history).where("dpd >= 90")
    judged = next_event(scored, months_of((overdue, "month_end_date"), (settlement, "settlement_date"), (write_off, "writeoff_date")))
    reported = dpd_history.agg(F.max(month_number("month_end_date")).alias("last")).scalar()
    per_score = judged.groupBy(*run, "number", "score").agg(
        F.count("*").alias("n"), *(F.count_if(F.col("next_bad") <= F.col("number") + h).alias(f"bad_{h}") for h in HORIZONS))
    horizons = F.array(*(F.struct(F.lit(h).alias("horizon_months"), F.col(f"bad_{h}").alias("bad")) for h in HORIZONS))
    counts = per_score.select(*run, "number", "score", "n", F.inline(horizons)).where(F.col("number") + F.col("horizon_months") <= reported)

    key = [*run, "horizon_months"]
    known = F.col("score").isNotNull()
    counts = counts.select(*key, "score", "n", F.when(known, F.col("bad")).otherwise(0).alias("bad"), F.when(known, F.col("n") - F.col("bad")).otherwise(0).alias("good"))
    every = Window.partitionBy(*key)
    so_far = every.orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select("*", *(F.sum(x).over(w).alias(f"{x}_{name}") for x in ("bad", "good") for name, w in (("so_far", so_far), ("all", every))))
    share = lambda x: F.try_divide(F.col(f"{x}_so_far").cast("double"), F.col(f"{x}_all"))
    # Pairs of a default and a loan with a higher score, equal scores half.
    won = F.col("bad") * (F.col("good_all") - F.col("good_so_far") + F.col("good") / 2)
    auc = F.try_divide(F.sum(won), F.max("bad_all").cast("double") * F.max("good_all"))
    loans = F.sum(F.when(known, F.col("n")).otherwise(0))
    return ranked.groupBy(*key).agg(
        loans.alias("loans"), F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("unscored"), F.sum("bad").alias("defaults"),
        F.try_divide(F.sum("bad").cast("double"), loans).alias("default_rate"), auc.alias("auc"), (2 * auc - 1).alias("gini"), F.max(F.when(known, share("bad") - share("good"))).alias("ks"))


def portfolio_risk_cube(portfolio: DataFrame, loan_master: DataFrame, customer_master: DataFrame) -> DataFrame:
    """Loans, customers, outstanding and its share 90 days past due, per month by state and product, with subtotals.

    Balances are first summed per month, customer and product.  A customer has one state, so marking
    one of the customer's products makes customers add up, and all levels come from small sums
    instead of four distinct counts over the whole table."""
    states = current_customers(customer_master).select("customer_id", F.upper(F.trim("state")).alias("state"))
    loans = current_loans(loan_master).select("loan_id", "customer_id", "product_code").join(states, "customer_id", "left")
    balances = newest_delivery(portfolio, ["loan_id", "month_end_date"]).select("loan_id", "month_end_date", "outstanding_principal", "dpd")
    amount = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast(MONEY)
    held = balances.join(loans, "loan_id", "left").groupBy("month_end_date", "customer_id", "state", "product_code").agg(
        F.count("*").alias("loans"), amount(F.col("outstanding_principal")).alias("outstanding"),
        amount(F.when(F.col("dpd") >= 90, F.col("outstanding_principal"))).alias("outstanding_90"))
    one = Window.partitionBy("month_end_date", "customer_id").orderBy("product_code")  # a customer's products
    known = F.col("customer_id").isNotNull()
    marked = held.select("*", known.cast("int").alias("holders"), (known & (F.row_number().over(one) == 1)).cast("int").alias("customers"))
    sums = marked.groupBy("month_end_date", "state", "product_code").agg(*(F.sum(x).alias(x) for x in ("loans", "outstanding", "outstanding_90", "holders", "customers")))

    month, state, product = (F.col(x) for x in ("month_end_date", "state", "product_code"))
    cube = sums.groupingSets([[month, state, product], [month, state], [month, product], [month]], month, state, product).agg(
        F.grouping("state").alias("all_states"), F.grouping("product_code").alias("all_products"), F.sum("loans").alias("loans"),
        F.when(F.grouping("product_code") == 0, F.sum("holders")).otherwise(F.sum("customers")).alias("customers"),
        F.sum("outstanding").cast(MONEY).alias("outstanding"), F.sum("outstanding_90").cast(MONEY).alias("outstanding_90"))
    level = (F.when((F.col("all_states") == 0) & (F.col("all_products") == 0), "STATE_PRODUCT").when(F.col("all_states") == 0, "STATE")
             .when(F.col("all_products") == 0, "PRODUCT").otherwise("TOTAL"))
    return cube.select(
        "month_end_date", level.alias("level"), "state", "product_code", "loans", "customers", "outstanding", "outstanding_90",
        F.try_divide(F.col("outstanding_90").cast("double") * 100, F.col("outstanding").cast("double")).alias("par90_pct"))


def behaviour_panel_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return behaviour_panel(f.dpd_history, f.settlement_cases, f.write_off_data)


def score_run_backtest_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return score_run_backtest(spark.read.parquet(feed_path(feeds_dir, "score_runs")), f.dpd_history, f.settlement_cases, f.write_off_data)


def portfolio_risk_cube_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return portfolio_risk_cube(f.account_portfolio_monthly, f.loan_master, f.customer_master)
