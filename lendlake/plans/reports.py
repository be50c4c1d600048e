"""Portfolio monitoring reports and exploratory summaries.

Every report aggregates on Spark with a map-side combine first; global shares are taken over the
already aggregated rows (a handful of groups), never over the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.operators.joins import attach_one_row
from lendlake.functions.columns import bureau_score_band_label, bureau_score_band_text, norm_text, pct
from lendlake.plans.current import current_customers, current_dpd, current_loans
from lendlake.plans.features import bureau_features
from lendlake.plans.targets import target_calendar_window, target_mob_window
from lendlake.sources.catalog import Feeds


def _all_rows() -> Window:
    """A window over all rows; used only over small, already aggregated tables."""
    return Window.partitionBy()


def _rate_report(df: DataFrame, key, total_name: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias(total_name),
        F.sum("target_default").cast("long").alias("defaults"),
    )


# ---------------------------------------------------------------- monitoring

def default_rate_by_month(labels: DataFrame) -> DataFrame:
    """Default rate by observation-month cohort of the calendar-window labels."""
    g = _rate_report(labels, F.trunc("observation_date", "month").alias("cohort_month"), "total_accounts")
    return g.select(
        "cohort_month", "total_accounts", "defaults", pct("defaults", "total_accounts").alias("default_rate_pct")
    ).orderBy("cohort_month")


def default_rate_by_product(labels: DataFrame, loans: DataFrame) -> DataFrame:
    """Default rate and average sanctioned amount by product over the labelled loans."""
    j = labels.select("loan_id", "target_default").join(loans.select("loan_id", "product_code", "sanction_amount"), "loan_id")
    g = j.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("total_loans"),
        F.sum("target_default").cast("long").alias("defaults"),
        F.round(F.avg("sanction_amount"), 0).cast("double").alias("avg_sanction_amount"),
    )
    return g.select(
        "product_code",
        "total_loans",
        "defaults",
        pct("defaults", "total_loans").alias("default_rate_pct"),
        "avg_sanction_amount",
    ).orderBy(F.col("default_rate_pct").desc(), "product_code")


def default_rate_by_bureau_band(labels: DataFrame, bureau: DataFrame) -> DataFrame:
    """Default rate by the text band of the customer's latest CIBIL score."""
    picks = bureau_features(bureau).select("customer_id", "bureau_score")
    j = labels.select("customer_id", "target_default").join(picks, "customer_id")
    g = _rate_report(j, bureau_score_band_text(F.col("bureau_score")).alias("bureau_score_band"), "total")
    return g.select(
        "bureau_score_band", "total", "defaults", pct("defaults", "total").alias("default_rate_pct")
    ).orderBy(F.col("default_rate_pct").desc(), "bureau_score_band")


def npa_migration(portfolio: DataFrame) -> DataFrame:
    """Accounts, outstanding, provision and coverage by month and asset class (copies counted once)."""
    rows = portfolio.dropDuplicates(["loan_id", "month_end_date"])
    g = rows.groupBy("month_end_date", "asset_class").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("outstanding_principal").cast("decimal(28,2)").alias("total_outstanding"),
        F.sum("provision_amount").cast("decimal(28,2)").alias("total_provision"),
    )
    return g.select(
        "month_end_date",
        "asset_class",
        "accounts",
        "total_outstanding",
        "total_provision",
        pct("total_provision", "total_outstanding").alias("pcr_pct"),
    ).orderBy("month_end_date", "asset_class")


def writeoff_recovery_by_year(write_off: DataFrame) -> DataFrame:
    """Write-off and recovery totals and recovery rate by write-off year and type."""
    g = write_off.groupBy(F.trunc("writeoff_date", "year").alias("writeoff_year"), "writeoff_type").agg(
        F.count(F.lit(1)).alias("cases"),
        F.sum("writeoff_amount").cast("decimal(28,2)").alias("total_writeoff"),
        F.sum("recovery_amount").cast("decimal(28,2)").alias("total_recovery"),
    )
    return g.select(
        "writeoff_year",
        "writeoff_type",
        "cases",
        "total_writeoff",
        "total_recovery",
        pct("total_recovery", "total_writeoff").alias("recovery_rate_pct"),
    ).orderBy("writeoff_year", "writeoff_type")


def channel_transactions(loan_master: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per-loan transaction and bounce counts with the loan's normalised channel.

    Re-sent transactions are removed on txn_id, then counted per loan with a map-side combine (the
    pooled co-lending account shrinks to one row per map task before the shuffle), and only the
    per-loan counts are joined to the one-row-per-loan current loans.
    """
    txns = transactions.select("txn_id", "loan_id", "bounce_flag").dropDuplicates(["txn_id"])
    per_loan = txns.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("txns"), F.count(F.when(F.col("bounce_flag"), 1)).alias("bounces")
    )
    loans = current_loans(loan_master).select("loan_id", norm_text("sourcing_channel").alias("sourcing_channel"))
    return per_loan.join(loans, "loan_id")


def bounce_rate_by_channel(loan_master: DataFrame, transactions: DataFrame) -> DataFrame:
    """Loans, transactions, bounces and bounce percentage by sourcing channel."""
    g = channel_transactions(loan_master, transactions).groupBy("sourcing_channel").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("bounces").cast("long").alias("total_bounces"),
        F.sum("txns").cast("long").alias("total_txns"),
    )
    return g.select(
        "sourcing_channel", "loans", "total_bounces", "total_txns", pct("total_bounces", "total_txns").alias("bounce_rate_pct")
    ).orderBy(F.col("bounce_rate_pct").desc(), "sourcing_channel")


SKETCH_LOG2_BUCKETS = 14


def approx_bounce_rate_by_channel(loan_master: DataFrame, transactions: DataFrame) -> DataFrame:
    """The channel bounce report with a HyperLogLog++ distinct-loan estimate.

    Skips the per-loan regrouping of the exact report: de-duplicated transactions join the current
    loans directly (broadcast when AQE measures the loan side small, skew-split otherwise) and the
    channel aggregate carries a HyperLogLog sketch of loan ids with 2^14 buckets, which counts small channels exactly.
    """
    txns = transactions.select("txn_id", "loan_id", "bounce_flag").dropDuplicates(["txn_id"])
    loans = current_loans(loan_master).select("loan_id", norm_text("sourcing_channel").alias("sourcing_channel"))
    g = txns.join(loans, "loan_id").groupBy("sourcing_channel").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("loan_id", F.lit(SKETCH_LOG2_BUCKETS))).alias("loans_approx"),
        F.count(F.when(F.col("bounce_flag"), 1)).alias("total_bounces"),
        F.count(F.lit(1)).alias("total_txns"),
    )
    return g.select(
        "sourcing_channel",
        F.col("loans_approx").cast("long").alias("loans_approx"),
        "total_bounces",
        "total_txns",
        pct("total_bounces", "total_txns").alias("bounce_rate_pct"),
    ).orderBy(F.col("bounce_rate_pct").desc(), "sourcing_channel")


# ---------------------------------------------------------------- exploration

CUSTOMER_PROFILE_COLUMNS = ["gender", "marital_status", "occupation_type", "kyc_status", "own_rent_flag", "state"]


def customer_value_counts(customers: DataFrame) -> DataFrame:
    """Frequency of every stored value of the main demographic columns of current customers."""
    c = current_customers(customers).select(*CUSTOMER_PROFILE_COLUMNS)
    long = c.unpivot([], CUSTOMER_PROFILE_COLUMNS, "column_name", "value").where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("customers"))


def top_states_occupations(customers: DataFrame) -> DataFrame:
    """Top ten states and top eight occupation types by customers, values normalised."""
    c = current_customers(customers).select(
        norm_text("state").alias("state"), norm_text("occupation_type").alias("occupation_type")
    )
    long = c.unpivot([], ["state", "occupation_type"], "dimension", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("customers"))
    w = Window.partitionBy("dimension").orderBy(F.col("customers").desc(), F.col("value").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    keep = ((F.col("dimension") == "state") & (F.col("rank") <= 10)) | (
        (F.col("dimension") == "occupation_type") & (F.col("rank") <= 8)
    )
    return ranked.where(keep).select("dimension", "rank", "value", "customers").orderBy("dimension", "rank")


def income_histogram(customers: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histogram of annual income in lakh over current customers, empty bins included."""
    spark = customers.sparkSession
    x = current_customers(customers).select((F.col("annual_income").cast("double") / 100000.0).alias("x")).where(
        F.col("x").isNotNull()
    )
    stats = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / bins
    binned = (
        attach_one_row(x, stats)
        .select(
            F.when(F.col("hi") == F.col("lo"), F.lit(0))
            .when(F.col("x") == F.col("hi"), F.lit(bins - 1))
            .otherwise(F.least(F.lit(bins - 1), F.floor((F.col("x") - F.col("lo")) / w)))
            .cast("int")
            .alias("bin")
        )
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    grid = attach_one_row(spark.range(bins).select(F.col("id").cast("int").alias("bin")), stats)
    return (
        grid.join(binned, "bin", "left")
        .select(
            "bin",
            (F.col("lo") + F.col("bin") * w).alias("bin_start"),
            (F.col("lo") + (F.col("bin") + 1) * w).alias("bin_end"),
            F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        )
        .where(F.col("bin_start").isNotNull())
        .orderBy("bin")
    )


def portfolio_summary(loan_master: DataFrame) -> DataFrame:
    """Loan count, AUM in crore, average ticket in lakh, average rate and tenure, loans by status."""
    loans = current_loans(loan_master)
    totals = loans.agg(
        F.count(F.lit(1)).alias("loans"),
        F.round(F.sum("sanction_amount") / F.lit(10**7).cast("decimal(10,0)"), 2).cast("double").alias("total_aum_cr"),
        F.round(F.avg("sanction_amount") / F.lit(10**5).cast("decimal(10,0)"), 2).cast("double").alias("avg_ticket_lakh"),
        F.round(F.avg("interest_rate"), 2).cast("double").alias("avg_interest_rate"),
        F.round(F.avg(F.col("tenure_months").cast("decimal(20,0)")), 1).cast("double").alias("avg_tenure_months"),
    )
    by_status = (
        loans.where(F.col("loan_status").isNotNull())
        .groupBy("loan_status")
        .agg(F.count(F.lit(1)).alias("loans"))
        .agg(
            F.sort_array(F.collect_list(F.struct((-F.col("loans")).alias("k"), F.col("loan_status"), F.col("loans")))).alias(
                "__s"
            )
        )
        .select(
            F.transform("__s", lambda s: F.struct(s["loan_status"].alias("loan_status"), s["loans"].alias("loans"))).alias(
                "status_counts"
            )
        )
    )
    return attach_one_row(totals, by_status).select(
        "loans", "total_aum_cr", "avg_ticket_lakh", "avg_interest_rate", "avg_tenure_months", "status_counts"
    )


def bureau_score_band_profile(bureau: DataFrame) -> DataFrame:
    """Customers per bureau score band of the latest CIBIL pull, share and average utilisation."""
    b = bureau_features(bureau).withColumn("band", bureau_score_band_label(F.col("bureau_score")))
    g = b.where(F.col("band").isNotNull()).groupBy("band").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("credit_utilisation_pct").cast("decimal(24,4)")).alias("__util"),
    )
    return g.select(
        "band",
        "customers",
        pct(F.col("customers"), F.sum("customers").over(_all_rows())).alias("share_pct"),
        F.round("__util", 2).cast("double").alias("avg_utilisation_pct"),
    ).orderBy("band")


def dpd_summary(dpd_history: DataFrame) -> DataFrame:
    """Records, loans, worst DPD and shares of delinquent and 90+ records of the current history."""
    d = current_dpd(dpd_history).select("loan_id", F.coalesce("dpd", F.lit(0)).alias("dpd"))
    g = d.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("loan_id").alias("unique_loans"),
        F.max("dpd").alias("max_dpd"),
        F.count(F.when(F.col("dpd") > 0, 1)).alias("__gt0"),
        F.count(F.when(F.col("dpd") >= 90, 1)).alias("__ge90"),
    )
    return g.select(
        "total_records",
        "unique_loans",
        F.col("max_dpd").cast("int").alias("max_dpd"),
        pct("__gt0", "total_records").alias("pct_dpd_gt0"),
        pct("__ge90", "total_records").alias("pct_dpd_ge90"),
    )


def vintage_curve(dpd_history: DataFrame, loan_master: DataFrame) -> DataFrame:
    """90+ DPD rate by disbursement quarter and month on book over months 7 to 18."""
    d = current_dpd(dpd_history).select(
        "loan_id", F.coalesce("dpd", F.lit(0)).alias("dpd"), F.coalesce("mob", F.lit(0)).alias("mob")
    ).where(F.col("mob").between(7, 18))
    loans = current_loans(loan_master).select("loan_id", "disbursement_date")
    j = d.join(loans, "loan_id", "left")
    vintage = F.when(
        F.col("disbursement_date").isNull(), F.lit("NaT")
    ).otherwise(F.concat(F.year("disbursement_date").cast("string"), F.lit("Q"), F.quarter("disbursement_date").cast("string")))
    g = j.groupBy(vintage.alias("vintage"), F.col("mob").cast("int").alias("mob")).agg(
        F.count(F.lit(1)).alias("accounts"), F.count(F.when(F.col("dpd") >= 90, 1)).alias("__bad")
    )
    return g.select("vintage", "mob", "accounts", (F.col("__bad") * 100.0 / F.col("accounts")).alias("dpd90_rate")).orderBy(
        "vintage", "mob"
    )


def vintage_pivot(curve: DataFrame) -> DataFrame:
    """One row per month on book, one column per vintage quarter, missing cells 0."""
    return curve.groupBy("mob").pivot("vintage").agg(F.first("dpd90_rate")).fillna(0.0).orderBy("mob")


def target_distribution(labels: DataFrame) -> DataFrame:
    """Good and bad loan counts and shares of the months-on-book labels."""
    g = labels.groupBy("target_default").agg(F.count(F.lit(1)).alias("loans"))
    return g.select(
        F.col("target_default").cast("int").alias("target_default"),
        F.when(F.col("target_default") == 1, "Bad").otherwise("Good").alias("label"),
        "loans",
        pct(F.col("loans"), F.sum("loans").over(_all_rows())).alias("share_pct"),
    ).orderBy("target_default")


def writeoff_summary(write_off: DataFrame) -> DataFrame:
    """Cases, total write-off and recovery in lakh and the overall recovery rate."""
    w = write_off.select(
        F.coalesce("writeoff_amount", F.lit(0)).alias("wo"), F.coalesce("recovery_amount", F.lit(0)).alias("rec")
    )
    g = w.agg(F.count(F.lit(1)).alias("cases"), F.sum("wo").alias("__wo"), F.sum("rec").alias("__rec"))
    lakh = F.lit(100000).cast("decimal(10,0)")
    return g.select(
        "cases",
        F.round(F.coalesce(F.col("__wo"), F.lit(0)) / lakh, 2).cast("double").alias("total_writeoff_lakh"),
        F.round(F.coalesce(F.col("__rec"), F.lit(0)) / lakh, 2).cast("double").alias("total_recovery_lakh"),
        pct(F.coalesce(F.col("__rec"), F.lit(0)), F.greatest(F.coalesce(F.col("__wo"), F.lit(0)), F.lit(1)), 1).alias(
            "recovery_rate_pct"
        ),
    )


def settlement_summary(settlement: DataFrame) -> DataFrame:
    """Settled cases and average, minimum and maximum waiver percentage (null read as 0)."""
    w = F.coalesce(F.col("waiver_percentage"), F.lit(0)).cast("double")
    return settlement.agg(
        F.count(F.lit(1)).alias("cases"),
        F.avg(w).alias("avg_waiver_pct"),
        F.min(w).alias("min_waiver_pct"),
        F.max(w).alias("max_waiver_pct"),
    )


# ---------------------------------------------------------------- jobs

def _calendar_labels(f: Feeds) -> DataFrame:
    return target_calendar_window(f.loan_master, f.dpd_history, f.settlement_cases, f.write_off_data)


def default_rate_by_month_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return default_rate_by_month(_calendar_labels(Feeds(spark, feeds_dir)))


def default_rate_by_product_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return default_rate_by_product(_calendar_labels(f), current_loans(f.loan_master))


def default_rate_by_bureau_band_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return default_rate_by_bureau_band(_calendar_labels(f), f.bureau_cibil)


def npa_migration_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return npa_migration(Feeds(spark, feeds_dir).account_portfolio_monthly)


def writeoff_recovery_by_year_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return writeoff_recovery_by_year(Feeds(spark, feeds_dir).write_off_data)


def bounce_rate_by_channel_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return bounce_rate_by_channel(f.loan_master, f.repayment_transactions)


def approx_bounce_rate_by_channel_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return approx_bounce_rate_by_channel(f.loan_master, f.repayment_transactions)


def customer_value_counts_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return customer_value_counts(Feeds(spark, feeds_dir).customer_master)


def top_states_occupations_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return top_states_occupations(Feeds(spark, feeds_dir).customer_master)


def income_histogram_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return income_histogram(Feeds(spark, feeds_dir).customer_master)


def portfolio_summary_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return portfolio_summary(Feeds(spark, feeds_dir).loan_master)


def bureau_score_band_profile_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return bureau_score_band_profile(Feeds(spark, feeds_dir).bureau_cibil)


def dpd_summary_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return dpd_summary(Feeds(spark, feeds_dir).dpd_history)


def vintage_curve_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return vintage_curve(f.dpd_history, f.loan_master)


def vintage_pivot_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return vintage_pivot(vintage_curve(f.dpd_history, f.loan_master))


def target_distribution_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    f = Feeds(spark, feeds_dir)
    return target_distribution(target_mob_window(f.dpd_history, f.settlement_cases, f.write_off_data))


def writeoff_summary_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return writeoff_summary(Feeds(spark, feeds_dir).write_off_data)


def settlement_summary_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return settlement_summary(Feeds(spark, feeds_dir).settlement_cases)
