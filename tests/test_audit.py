"""Audits and behaviour tables against values computed by hand.  All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

from lendlake.plans import audit, behaviour

from made_up_feeds import MadeUpFeeds, rows


def end(month: int, year: int = 2024) -> dt.date:
    return dt.date(year + month // 12, month % 12 + 1, 1) - dt.timedelta(1)


def test_payments_settle_the_oldest_instalment_first(spark):
    due = rows(spark, "dpd_history", *(dict(loan_id=loan, month_end_date=end(m), emi_due=D(100), dpd=0, load_date=end(m)) for loan in (1, 2) for m in (1, 2, 3)))
    pay = lambda i, day, amount, **more: dict(txn_id=i, loan_id=1, txn_type=" emi", txn_date=day, txn_amount=D(amount)) | more
    paid = rows(
        spark, "repayment_transactions", pay(1, dt.date(2024, 1, 5), 60), pay(1, dt.date(2024, 1, 5), 60), pay(2, end(2), 40), pay(3, end(2), 70),
        pay(4, end(3), 500, bounce_flag=True), pay(5, None, 500), pay(6, end(3), 500, txn_type="Part Prepayment"), pay(7, end(5), 20))
    found = {(r.loan_id, r.month_end_date.month): (r.paid_amount, r.settled_date, r.ledger_dpd) for r in audit.payment_allocation(due, paid).collect()}
    assert found == {
        (1, 1): (100, end(2), 0), (1, 2): (90, None, 0), (1, 3): (0, None, 31),
        (2, 1): (0, None, 0), (2, 2): (0, None, 29), (2, 3): (0, None, 60)}


def test_payments_are_sorted_again_without_their_running_totals(spark):
    plan = audit.payment_allocation(rows(spark, "dpd_history"), rows(spark, "repayment_transactions"))._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Window":
        plan = plan.children().head()
    while plan.nodeName() == "Window":
        plan = plan.children().head()
    sorted_again = {plan.output().apply(i).name() for i in range(plan.output().size())}
    assert "settled_part" in sorted_again and sorted_again.isdisjoint({"mark", "paid", "due_so_far", "paid_so_far", "paid_in_all"})


def test_feeds_without_a_common_month_have_no_breaks(spark):
    month = dict(loan_id=1, month_end_date=end(1), load_date=end(1))
    history, write_off = rows(spark, "dpd_history", month), rows(spark, "write_off_data")
    assert audit.month_end_reconciliation(history, rows(spark, "account_portfolio_monthly"), write_off).count() == 0
    balance = rows(spark, "account_portfolio_monthly", month | dict(write_off_flag=True, dpd=0))
    assert audit.month_end_reconciliation(history, balance, write_off).first().breaks == ["DPD", "WRITE_OFF"]


def test_inputs_of_a_feed_that_did_not_arrive_are_missing(spark):
    feeds = MadeUpFeeds(spark, loan_master=[dict(loan_id=1, customer_id=1, sanction_amount=D(5), load_date=end(1))])
    found = {(r.source_table, r.input): r.missing_share for r in audit.feature_missing_share_by_month(feeds).collect()}
    assert {k for k, share in found.items() if share < 1} == {("loan_master", "sanction_amount")}
    assert ("bureau_cibil", "wilful_default_flag") in found and ("application_form", "application_id") not in found


def test_later_months_change_only_the_outcome(spark):
    late = {1: 5, 2: 40, 4: 10, 5: None, 6: 3, 7: 9, 19: 95, 20: 0}
    history = rows(spark, "dpd_history", *(dict(loan_id=1, month_end_date=end(m), dpd=d, load_date=end(m), bounce_flag=m == 2) for m, d in late.items()))
    none = rows(spark, "settlement_cases"), rows(spark, "write_off_data")
    full = {r.month: r for r in behaviour.behaviour_panel(history, *none).collect()}
    assert [full[k].delinquent_months for k in sorted(full)] == [1, 2, 1, 0, 1, 2, 1, 0]
    assert [full[k].default_next_12m for k in sorted(full)] == [0, 0, 0, 0, 0, 1, None, None]
    early = {r.month: r for r in behaviour.behaviour_panel(history.where(history.month_end_date < end(8)), *none).collect()}
    assert all(tuple(early[k])[:-1] == tuple(full[k])[:-1] for k in early)
