WITH months AS (
  SELECT * FROM dpd_history QUALIFY row_number() OVER (PARTITION BY loan_id, month_end_date ORDER BY load_date DESC) = 1
),
due AS (
  SELECT loan_id, month_end_date, emi_due, dpd, sum(emi_due) OVER (PARTITION BY loan_id ORDER BY month_end_date) AS owed
  FROM months WHERE emi_due > 0
),
payments AS (
  SELECT DISTINCT ON (txn_id) loan_id, txn_date, txn_amount FROM repayment_transactions
  WHERE upper(trim(txn_type)) = 'EMI' AND bounce_flag IS NOT TRUE AND txn_date IS NOT NULL AND txn_amount > 0
),
received AS (
  SELECT loan_id, txn_date, sum(sum(txn_amount)) OVER (PARTITION BY loan_id ORDER BY txn_date) AS got FROM payments GROUP BY loan_id, txn_date
),
settled AS (
  SELECT d.loan_id, d.month_end_date, any_value(d.emi_due) AS emi_due, any_value(d.dpd) AS dpd, any_value(d.owed) AS owed,
         max(r.got) AS got, min(CASE WHEN r.got >= d.owed THEN r.txn_date END) AS settled_date
  FROM due d LEFT JOIN received r ON r.loan_id = d.loan_id
  GROUP BY d.loan_id, d.month_end_date
)
SELECT s.loan_id, s.month_end_date, any_value(s.emi_due) AS emi_due,
       any_value(greatest(0, least(s.emi_due, coalesce(s.got, 0) - (s.owed - s.emi_due)))) AS paid_amount,
       any_value(s.settled_date) AS settled_date, any_value(s.dpd) AS reported_dpd,
       coalesce(max(CASE WHEN o.settled_date IS NULL OR o.settled_date > s.month_end_date THEN s.month_end_date - o.month_end_date END), 0) AS ledger_dpd
FROM settled s JOIN settled o ON o.loan_id = s.loan_id AND o.month_end_date <= s.month_end_date
GROUP BY s.loan_id, s.month_end_date
