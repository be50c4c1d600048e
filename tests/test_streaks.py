"""Streaks of bounced presentments as deliveries arrive.  All rows are made up for the tests."""

import datetime as dt
import random
import tempfile
from decimal import Decimal as D

from lendlake.streaming.streaks import bounce_streaks, presentments, run_streak_monitor

from made_up_feeds import rows


def test_late_rows_correct_reported_streaks(spark):
    draw = random.Random(4)
    sent = [
        dict(txn_id=i, loan_id=draw.randrange(3), txn_type="EMI", txn_date=dt.date(2024, 1, 25) + dt.timedelta(draw.randrange(12)), txn_amount=D(i),
             bounce_flag=draw.choice([True, True, True, False, None]), load_date=dt.date(2024, 3, 1)) for i in range(150)]
    draw.shuffle(sent)
    feeds, out = tempfile.mkdtemp(prefix="feeds-"), tempfile.mkdtemp(prefix="streaks-")
    found = lambda df: sorted(tuple(r) for r in df.select(sorted(df.columns)).collect())
    for upto, part in ((75, sent[:75]), (150, sent[60:])):  # fifteen rows are sent again
        rows(spark, "repayment_transactions", *part).coalesce(1).write.mode("append").parquet(f"{feeds}/repayment_transactions.parquet")
        now = found(run_streak_monitor(spark, feeds, out))
        assert now and now == found(bounce_streaks(presentments(rows(spark, "repayment_transactions", *sent[:upto]))))
    assert found(run_streak_monitor(spark, feeds, out)) == now

    expected = []
    for loan in range(3):
        streak = []
        for t in [*sorted((x for x in sent if x["loan_id"] == loan), key=lambda x: (x["txn_date"], x["txn_id"])), None]:
            if t and t["bounce_flag"]:
                streak.append(t)
                continue
            if len(streak) >= 3:
                expected.append((sum(x["txn_amount"] for x in streak), len(streak), streak[0]["txn_date"], streak[0]["txn_id"], streak[-1]["txn_date"], loan, t is None))
            streak = []
    assert now == sorted(expected)
