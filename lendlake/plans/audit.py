"""Audits of the monthly feeds: do they agree with each other, with the payments, and are they complete?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.operators.dedup import newest_delivery
from lendlake.plans.current import current_dpd, current_loans, latest_application, latest_cibil_pull, latest_statement
from lendlake.sources.catalog import Feeds
from lendlake.sources.schemas import schema_of

LOAN_MONTH = ["loan_id", "month_end_date"]
AMOUNT, MONEY = "decimal(18,2)", "decimal(28,2)"  # one amount, and sums


def month_end_reconciliation(dpd_history: DataFrame, portfolio: DataFrame, write_off: DataFrame) -> DataFrame:
    """Loan months on which the delinquency feed, the balance feed and the write-off register disagree.

    Only months that both monthly feeds cover are compared; if one feed is empty, there are none."""
    span = lambda df: df.agg(F.min("month_end_date").alias("first"), F.max("month_end_date").alias("last"))
    shared = span(dpd_history).union(span(portfolio)).agg(
        F.when(F.count("first") == 2, F.max("first")).alias("first"), F.min("last").alias("last"))
    compared = lambda df: df.where(F.col("month_end_date").between(shared.select("first").scalar(), shared.select("last").scalar()))

    reported = current_dpd(compared(dpd_history)).select(*LOAN_MONTH, "dpd", "asset_class", F.lit(True).alias("in_history"))
    balances = newest_delivery(compared(portfolio), LOAN_MONTH).select(
        *LOAN_MONTH, F.col("dpd").alias("portfolio_dpd"), F.col("asset_class").alias("portfolio_asset_class"),
        "write_off_flag", "outstanding_principal", F.lit(True).alias("in_portfolio"))
    written_off = write_off.groupBy("loan_id").agg(F.min("writeoff_date").alias("writeoff_date"))
    rows = reported.join(balances, LOAN_MONTH, "full").join(written_off, "loan_id", "left")

    in_history, in_portfolio = F.col("in_history").isNotNull(), F.col("in_portfolio").isNotNull()
    tidy = lambda name: F.upper(F.trim(name))
    registered = F.coalesce(F.col("writeoff_date") <= F.col("month_end_date"), F.lit(False))
    checks = {
        "ASSET_CLASS": in_history & in_portfolio & ~tidy("asset_class").eqNullSafe(tidy("portfolio_asset_class")),
        "DPD": in_history & in_portfolio & ~F.col("dpd").eqNullSafe(F.col("portfolio_dpd")),
        "NOT_IN_DPD_HISTORY": ~in_history,
        "NOT_IN_PORTFOLIO": ~in_portfolio,
        "WRITE_OFF": in_portfolio & (F.coalesce("write_off_flag", F.lit(False)) != registered),
    }
    breaks = F.array_compact(F.array(*(F.when(broken, name) for name, broken in checks.items())))
    return rows.withColumn("breaks", breaks).where(F.size("breaks") > 0).select(
        *LOAN_MONTH, "breaks", "dpd", "portfolio_dpd", "asset_class", "portfolio_asset_class", "write_off_flag", "outstanding_principal")


def payment_allocation(dpd_history: DataFrame, transactions: DataFrame) -> DataFrame:
    """Every instalment with what payments settled of it, when, and the days past due that follow.

    Payments settle the oldest instalment first, so an instalment is settled once the loan's payments
    so far reach its instalments so far.  Both running totals come from one pass over the loan's
    days.  Payments are summed per loan and day before that: a pooled account with many payments
    brings one row per day to its task.  Both sorts hold a task's rows in memory, so a row takes only
    what is still needed from one to the other.
    """
    due = current_dpd(dpd_history).where("emi_due > 0").select(
        "loan_id", F.col("month_end_date").alias("day"), F.col("emi_due").cast(AMOUNT).alias("due"), F.lit(None).cast(MONEY).alias("paid"), F.col("dpd").alias("reported_dpd"))
    good = (F.upper(F.trim("txn_type")) == "EMI") & ~F.coalesce("bounce_flag", F.lit(False)) & F.col("txn_date").isNotNull() & (F.col("txn_amount") > 0)
    once = transactions.where(good).groupBy("txn_id").agg(F.first(F.struct("loan_id", "txn_date", "txn_amount")).alias("t"))
    paid = once.groupBy("t.loan_id", F.col("t.txn_date").alias("day")).agg(F.sum("t.txn_amount").cast(MONEY).alias("paid"))
    events = due.union(paid.select("loan_id", "day", F.lit(None).cast(AMOUNT), "paid", F.lit(None).cast("int")))

    loan = Window.partitionBy("loan_id")
    by_day = loan.orderBy("day")  # a range frame: payments of the due date count
    total = lambda name, over: F.coalesce(F.sum(name).over(over), F.lit(0)).cast(MONEY)
    ledger = events.select("*", total("due", by_day).alias("due_so_far"), total("paid", by_day).alias("paid_so_far"), total("paid", loan).alias("paid_in_all"))

    # From the highest amount down: an instalment looks for the first day on which payments had reached
    # its total, and its month end for the oldest instalment beyond what was paid by then.
    paid_up, month_end, instalment = 0, 1, 2
    mark = lambda kind, amount: F.struct(F.lit(kind).alias("kind"), F.col(amount).alias("amount"))
    marks = F.when(F.col("due").isNull(), F.array(mark(paid_up, "paid_so_far"))).otherwise(
        F.array(mark(instalment, "due_so_far"), mark(month_end, "paid_so_far")))
    settled_part = F.greatest(F.lit(0), F.least(F.col("due"), F.col("paid_in_all") - F.col("due_so_far") + F.col("due"))).cast(AMOUNT)
    down = loan.orderBy(F.col("amount").desc(), "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earliest = lambda kind: F.min(F.when(F.col("kind") == kind, F.col("day"))).over(down)
    found = ledger.select("loan_id", "day", "due", settled_part.alias("settled_part"), "reported_dpd", F.inline(marks)).select(
        "*", earliest(paid_up).alias("settled"), earliest(instalment).alias("oldest")).where(F.col("kind") != paid_up)
    of = lambda kind, name: F.max(F.when(F.col("kind") == kind, F.col(name)))
    return found.groupBy("loan_id", F.col("day").alias("month_end_date")).agg(
        F.max("due").alias("emi_due"), F.max("settled_part").alias("paid_amount"),
        of(instalment, "settled").alias("settled_date"), F.max("reported_dpd").alias("reported_dpd"),
        F.greatest(F.lit(0), F.coalesce(F.datediff("month_end_date", of(month_end, "oldest")), F.lit(0))).alias("ledger_dpd"))


#: Model inputs whose completeness is watched; None stands for every numeric and boolean column but ids.
WATCHED: dict[str, list[str] | None] = {
    "loan_master": ["sanction_amount", "interest_rate", "tenure_months"],
    "bureau_cibil": None,
    "application_form": None,
    "bank_statement": None,
    "income_documents": ["verified_income", "income_deviation_pct", "itr_assessed_income", "mismatch_flag"],
    "dpd_history": ["dpd", "overdue_amount", "bounce_flag", "asset_class", "mob"],
}
NOT_WATCHED = {"credit_card_payment_flag"}


def watched_inputs(feed: str) -> list[str]:
    measures = [x.name for x in schema_of(feed) if isinstance(x.dataType, (T.NumericType, T.BooleanType)) and not x.name.endswith("_id")]
    return WATCHED[feed] or [x for x in measures if x not in NOT_WATCHED]


def feature_missing_share_by_month(f: Feeds) -> DataFrame:
    """Share of loans without a value, per disbursement month and model input.

    An input is missing where it is null or its feed has no row for the loan, so a feed that fails to
    arrive shows as 1.  Only a flag per input travels through the joins."""
    present = lambda feed: [F.col(x).isNotNull().alias(f"{feed}.{x}") for x in watched_inputs(feed)]
    loans = current_loans(f.loan_master).select("loan_id", "customer_id", F.trunc("disbursement_date", "month").alias("disbursement_month"), *present("loan_master"))
    picked = {
        "bureau_cibil": latest_cibil_pull(f.bureau_cibil), "application_form": latest_application(f.application_form),
        "bank_statement": latest_statement(f.bank_statement), "income_documents": f.income_documents.dropDuplicates(["customer_id"])}
    for feed, rows in picked.items():
        loans = loans.join(rows.select("customer_id", *present(feed)), "customer_id", "left")
    history = current_dpd(f.dpd_history).groupBy("loan_id").agg(
        *(F.bool_or(F.col(x).isNotNull()).alias(f"dpd_history.{x}") for x in watched_inputs("dpd_history")))
    loans = loans.join(history, "loan_id", "left")
    inputs = [(feed, x) for feed in WATCHED for x in watched_inputs(feed)]
    counts = loans.groupBy("disbursement_month").agg(
        F.count("*").alias("loans"),
        F.array(*(F.struct(F.lit(feed).alias("source_table"), F.lit(x).alias("input"), F.count_if(F.col(f"`{feed}.{x}`")).alias("present")) for feed, x in inputs)).alias("inputs"))
    missing = F.col("loans") - F.col("present")
    return counts.select("disbursement_month", "loans", F.inline("inputs")).select(
        "disbursement_month", "source_table", "input", "loans", missing.alias("missing"), (missing / F.col("loans")).alias("missing_share"))


def month_end_reconciliation_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return month_end_reconciliation(f.dpd_history, f.account_portfolio_monthly, f.write_off_data)


def payment_allocation_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return payment_allocation(f.dpd_history, f.repayment_transactions)


def feature_missing_share_by_month_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return feature_missing_share_by_month(Feeds(spark, feeds_dir))
