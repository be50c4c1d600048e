"""Features, wide tables and reports against values computed by hand.  All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from lendlake.functions.columns import EMPLOYMENT_RISK_PATTERNS
from lendlake.plans import dataset, features, reports, validation, views

from made_up_feeds import MadeUpFeeds, rows


def day(month: int, n: int = 1) -> dt.date:
    return dt.date(2024, month, n)


def test_bureau_view_keeps_every_pull(spark):
    pull = dict(customer_id=1, bureau_agency="CRIF", bureau_pull_date=day(1), load_date=day(2))
    df = rows(
        spark, "bureau_cibil",
        pull | dict(bureau_score=750, suit_filed_flag=True, wilful_default_flag=False, max_dpd_12m=90, max_dpd_24m=89, written_off_accounts=1,
                    recent_enquiries_3m=3, total_tradelines=3, unsecured_tradelines=2),
        pull, pull)
    found = [tuple(r)[3:] for r in features.bureau_features_view(df).orderBy("bureau_score").collect()]
    assert found == [(None, None, None, 0, 0, 0, 0, 0.0, "High-Risk (<600)")] * 2 + [(750, 1, 0, 1, 0, 1, 1, 0.6667, "Prime (750+)")]


def test_behaviour_view_counts_every_delivered_row(spark):
    loans = rows(spark, "loan_master", dict(loan_id=1, customer_id=7, load_date=day(1)), dict(loan_id=1, customer_id=8, load_date=day(2)), dict(loan_id=2, customer_id=9, load_date=day(2)))
    month = lambda mob, dpd, overdue, bounce, asset: dict(loan_id=1, mob=mob, dpd=dpd, overdue_amount=overdue, bounce_flag=bounce, asset_class=asset)
    history = rows(spark, "dpd_history", month(3, 10, D(5), True, "STD"), month(3, 10, D(5), True, "STD"), month(9, 40, None, None, "npa"), month(14, 95, D(7), False, "D1"),
                   month(None, 200, None, False, None), month(16, 0, None, False, "STD"), dict(loan_id=3, mob=1, dpd=9))
    (found,) = features.behavioral_features_view(history, loans).collect()
    assert tuple(found) == (1, 8, 200, 40, 10, D(7), D(17), 2, 6, 0.3333, 2, 1)


def test_cash_flow_of_the_latest_statement(spark):
    latest = dict(customer_id=1, statement_end_date=day(3), load_date=day(4))
    df = rows(
        spark, "bank_statement",
        latest | dict(avg_monthly_credit=D(300), avg_monthly_debit=D(100), avg_monthly_emi_outflow=None, avg_eod_balance=D(50), emi_bounce_count=1,
                      inward_cheque_bounce_count=1, outward_cheque_bounce_count=1, cash_withdrawal_pct=D("40.01"), salary_flag=True),
        latest | dict(avg_monthly_credit=D(200)), dict(customer_id=1, statement_end_date=day(2), load_date=day(9), avg_monthly_credit=D(900)),
        dict(customer_id=2, statement_end_date=day(1), load_date=day(1), avg_monthly_credit=D(0), avg_eod_balance=D(9), emi_bounce_count=5))
    assert [tuple(r) for r in features.cashflow_features(df).orderBy("customer_id").collect()] == [(1, 0.6667, None, 0.1667, 1, 1, 1, 0, 0), (2, 0.0, 0.0, 0.0, 0, 0, 0, 0, 0)]


def test_first_matching_pattern_gives_the_risk(spark):
    texts = ["Salaried - Contract", "salaried - mnc", "Salaried - MNC", " Government\nPSU", None, "", "a\\b_c", "a\\bXc"]
    df = rows(spark, "application_form", *(dict(application_id=i, employment_type=t) for i, t in enumerate(texts)))
    ranks = lambda *rules: [(r.matched_pattern, r.employment_risk_rank) for r in features.employment_risk_rules(df, *rules).orderBy("application_id").collect()]
    assert ranks() == [("%Salaried%", 2), (None, 5), ("%MNC%", 2), ("%Government%", 1), *[(None, 5)] * 4]
    assert [r for _, r in ranks([("a\\b_c", 9), ("%", 1), ("%\nPSU", 3)], 0)] == [1, 1, 1, 1, 0, 1, 9, 9]
    wins = lambda rules, p: sum(found == p for found, _ in ranks(rules))
    for i in range(1, len(EMPLOYMENT_RISK_PATTERNS)):
        moved = [EMPLOYMENT_RISK_PATTERNS[i], *EMPLOYMENT_RISK_PATTERNS[:i], *EMPLOYMENT_RISK_PATTERNS[i + 1 :]]
        assert wins(moved, moved[0][0]) >= wins(EMPLOYMENT_RISK_PATTERNS, moved[0][0])


@pytest.fixture(scope="module")
def feeds(spark):
    """Two loans of one customer and one of another, with two records of most feeds for the first."""
    loan = lambda i, c, loaded: dict(loan_id=i, customer_id=c, product_code="PL", sanction_amount=D(100 * i), disbursement_date=day(1, 31), load_date=day(loaded))
    return MadeUpFeeds(
        spark,
        loan_master=[loan(1, 7, 2), loan(1, 7, 3) | dict(loan_status="Closed"), loan(2, 7, 2), loan(3, 8, 2)],
        customer_master=[dict(customer_id=7, state="Goa", load_date=day(1)), dict(customer_id=7, state="Kerala", load_date=day(2))],
        application_form=[dict(application_id=5, customer_id=7, application_date=day(1), foir=D("0.5")), dict(application_id=6, customer_id=7, application_date=day(1), foir=D("0.7"), employment_type=" psu ")],
        bureau_cibil=[dict(customer_id=7, bureau_agency=" cibil", bureau_score=s, bureau_pull_date=day(m), load_date=day(m)) for m, s in ((1, 600), (2, 700))],
        bureau_refresh=[dict(customer_id=7, bureau_agency="CIBIL", refresh_cycle=c, bureau_pull_date=day(3), load_date=day(3)) for c in ("C1", "C2")],
        dpd_history=[dict(loan_id=1, month_end_date=day(m, 28), dpd=d, mob=m - 1, load_date=day(m, 28)) for m, d in ((2, 5), (3, 35))],
        account_portfolio_monthly=[dict(loan_id=1, month_end_date=day(2, 28), outstanding_principal=D(90), load_date=day(3))],
        repayment_transactions=[dict(txn_id=i, loan_id=1, txn_date=day(2, 5), txn_amount=D(i), load_date=day(3)) for i in (1, 2)],
        bank_statement=[dict(customer_id=7, avg_monthly_credit=D(10), avg_monthly_debit=D(4), statement_end_date=day(1), load_date=day(2))],
        income_documents=[dict(customer_id=8, verified_income=D(9), load_date=day(2))],
        settlement_cases=[dict(loan_id=2, waiver_amount=D(3), load_date=day(4))],
        write_off_data=[dict(loan_id=3, writeoff_amount=D(4), load_date=day(4))],
        disbursement_details=[dict(loan_id=1, disbursement_tranche_no=n, disbursed_amount=D(50 * n), load_date=day(2)) for n in (1, 2)])


def test_loan_360_holds_the_latest_of_every_feed(feeds):
    found = {r.loan_id: r.asDict() for r in dataset.loan360_master(feeds).collect()}
    assert set(found) == {1, 2, 3}
    names = ["loan_status", "cust_state", "app_application_id", "cibil_bureau_score", "refresh_refresh_cycle", "dpd_dpd", "port_outstanding_principal",
             "txn_txn_id", "stmt_avg_monthly_credit", "income_verified_income", "settle_waiver_amount", "wo_writeoff_amount", "disb_disbursed_amount"]
    assert [found[1][c] for c in names] == ["Closed", "Kerala", 6, 700, "C2", 35, D(90), 2, D(10), None, None, None, D(100)]
    assert [found[2][c] for c in names] == [None, "Kerala", 6, 700, "C2", None, None, None, D(10), None, D(3), None, None]
    assert [found[3][c] for c in names] == [None] * 9 + [D(9), None, D(4), None]


def test_master_join_holds_each_block(feeds):
    found = {r.loan_id: r for r in dataset.model_features(feeds).collect()}
    r = found[1]
    assert (r.sanction_amount, r.max_dpd_ever, r.bureau_score, r.net_cashflow_ratio, r.foir, r.employment_type) == (100.0, 35.0, 700, 0.6, 0.7, "PSU")
    assert (found[2].max_dpd_ever, found[2].bureau_score, found[3].bureau_score, found[3].foir) == (None, 700, None, None)
    assert {r.loan_id: r.max_dpd_ever for r in dataset.model_features(feeds, 1).collect()} == {1: 5.0, 2: None, 3: None}


def test_correlations_with_the_label(spark):
    table = spark.createDataFrame([(1, 0.0, 9.0, 1.0, 5.0, 0), (2, 1.0, 7.0, 2.0, 5.0, 0), (3, 2.0, 2.0, 2.0, 5.0, 1), (4, 3.0, 1.0, 1.0, 5.0, 1)],
                                  "loan_id long, up double, down double, none double, same double, target_default int")
    found = dataset.target_correlations(table, top=3).collect()
    assert [r.feature for r in found] == ["down", "up", "none"]
    assert [r.correlation for r in found] == pytest.approx([-0.9717, 0.8944, 0.0], abs=1e-3) and found[0].abs_correlation == -found[0].correlation
    assert dataset.target_correlations(table, top=1).count() == 1


def test_peak_decile_is_the_first_of_equals(spark):
    lift = lambda *ks: spark.createDataFrame(list(enumerate(ks, 1)), "decile int, ks_pct double")
    assert tuple(validation.peak_decile_ks(lift(-5.0, 20.0, 20.0, 3.0)).first()) == (2, 20.0)
    assert tuple(validation.peak_decile_ks(lift(-5.0, -7.0)).first()) == (1, -5.0)


def test_a_changed_view_changes_the_reports_above_it(spark, sf001):
    views.define_view_stack(spark, sf001)
    before = spark.table("r_default_rate_by_product").collect()
    labels, inputs = views.VIEWS["v_target_labels"]
    worst = lambda *tables: labels(*tables).withColumn("target_default", F.lit(1))
    views.define_view_stack(spark, sf001, views.VIEWS | {"v_target_labels": (worst, inputs)})
    assert all(r.default_rate_pct == 100 for r in spark.table("r_default_rate_by_product").collect()) and len(before) > 0
    assert before != spark.table("r_default_rate_by_product").collect()
    assert spark.table("v_modelling_dataset").where("target_default = 0").count() == 0 < spark.table("v_modelling_dataset").count()
    views.define_view_stack(spark, sf001)
    assert spark.table("r_default_rate_by_product").collect() == before == reports.default_rate_by_product_job(spark, sf001).collect()
