"""The feature layers, labels and monthly reports as SQL views, for teams that work in SQL.

Each view names the tables and views that it reads, and reads nothing else: a view that is defined
differently changes every view and report above it.  Catalyst inlines views, so a query reads only
the columns and rows it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.plans import current, dataset, reports, targets
from lendlake.sources.catalog import Feeds

#: What makes a view, and the feeds and views that it reads.
View = tuple[Callable[..., DataFrame], tuple[str, ...]]

#: Every view stands below the ones that read it.
VIEWS: dict[str, View] = {
    "v_current_loans": (current.current_loans, ("loan_master",)),
    "v_current_dpd": (current.current_dpd, ("dpd_history",)),
    "v_latest_bureau_pull": (current.latest_cibil_pull, ("bureau_cibil",)),
    "v_loan_terms": (dataset.loan_block, ("v_current_loans",)),
    "v_bureau_features": (dataset.bureau_block, ("v_latest_bureau_pull",)),
    "v_behavioral_features": (dataset.behaviour_block, ("v_current_dpd",)),
    "v_cashflow_features": (dataset.statement_block, ("bank_statement",)),
    "v_application_features": (dataset.application_block, ("application_form", "income_documents")),
    "v_model_features": (
        dataset.master_join, ("v_loan_terms", "v_behavioral_features", "v_bureau_features", "v_cashflow_features", "v_application_features")),
    "v_target_labels": (targets.target_calendar_window, ("v_current_loans", "v_current_dpd", "settlement_cases", "write_off_data")),
    "v_behavior_before_label": (partial(dataset.behaviour_block, last_month_on_book=targets.OBSERVATION_MONTHS - 1), ("v_current_dpd",)),
    "v_features_before_label": (
        dataset.master_join, ("v_loan_terms", "v_behavior_before_label", "v_bureau_features", "v_cashflow_features", "v_application_features")),
    "v_modelling_dataset": (lambda features, labels: features.join(labels.drop("customer_id"), "loan_id"), ("v_features_before_label", "v_target_labels")),
}

REPORTS: dict[str, View] = {
    "default_rate_by_month": (reports.default_rate_by_month, ("v_target_labels",)),
    "default_rate_by_product": (reports.default_rate_by_product, ("v_target_labels", "v_current_loans")),
    "default_rate_by_bureau_band": (reports.default_rate_by_bureau_band, ("v_target_labels", "v_latest_bureau_pull")),
    "npa_migration": (reports.npa_migration, ("account_portfolio_monthly",)),
    "writeoff_recovery_by_year": (reports.writeoff_recovery_by_year, ("write_off_data",)),
    "bounce_rate_by_channel": (reports.bounce_rate_by_channel, ("v_current_loans", "repayment_transactions")),
}


def define_views(spark: SparkSession, views: Mapping[str, View]) -> None:
    """Register ``views`` in their order as temp views over the tables and views that they name."""
    for name, (make, inputs) in views.items():
        make(*map(spark.table, inputs)).createOrReplaceTempView(name)


def define_view_stack(spark: SparkSession, feeds_dir: str, views: Mapping[str, View] = VIEWS) -> None:
    """Register the raw feeds, every layer and every report (``r_<name>``) as temp views."""
    Feeds(spark, feeds_dir).register_views()
    define_views(spark, {**views, **{f"r_{name}": report for name, report in REPORTS.items()}})


def all_reports(spark: SparkSession) -> DataFrame:
    """Every row of every monthly report over the defined stack: the report's name and the row as JSON."""
    rows = (spark.table(f"r_{name}").select(F.lit(name).alias("report"), F.to_json(F.struct("*")).alias("row")) for name in REPORTS)
    return reduce(DataFrame.union, rows)


def feature_view_stack_job(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Define the stack and return every row of its monthly reports."""
    define_view_stack(spark, feeds_dir)
    return all_reports(spark)
