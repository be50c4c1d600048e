WITH presented AS (
  SELECT DISTINCT ON (txn_id) loan_id, txn_id, txn_date, txn_amount, bounce_flag IS TRUE AS bounced
  FROM repayment_transactions WHERE upper(trim(txn_type)) = 'EMI' AND txn_date IS NOT NULL
),
-- Bounces with equally many paid presentments before them stand in a row.
numbered AS (
  SELECT *, count(*) FILTER (NOT bounced) OVER (PARTITION BY loan_id ORDER BY txn_date, txn_id) AS paid_before,
         count(*) FILTER (NOT bounced) OVER (PARTITION BY loan_id) AS paid
  FROM presented
)
SELECT loan_id, arg_min(txn_id, (txn_date, txn_id)) AS first_txn_id, min(txn_date) AS first_date, max(txn_date) AS last_date,
       count(*) AS bounces, coalesce(sum(txn_amount), 0) AS bounced_amount, paid_before = paid AS ongoing
FROM numbered WHERE bounced GROUP BY loan_id, paid_before, paid HAVING count(*) >= 3
