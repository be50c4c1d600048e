-- Bounce rate by normalised sourcing channel over de-duplicated transactions of current loans.
WITH t AS (
  SELECT DISTINCT ON (txn_id) txn_id, loan_id, bounce_flag FROM repayment_transactions
), l AS (
  SELECT loan_id, upper(trim(sourcing_channel)) AS sourcing_channel FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY load_date DESC) AS rn FROM loan_master
  ) WHERE rn = 1
)
SELECT l.sourcing_channel, count(DISTINCT t.loan_id) AS loans,
  count(*) FILTER (WHERE t.bounce_flag) AS total_bounces, count(*) AS total_txns,
  round(100.0 * count(*) FILTER (WHERE t.bounce_flag) / count(*), 2) AS bounce_rate_pct
FROM t JOIN l ON t.loan_id = l.loan_id
GROUP BY l.sourcing_channel
