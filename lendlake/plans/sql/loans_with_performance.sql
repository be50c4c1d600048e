-- Current loans with delinquency history.
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY load_date DESC) AS rn FROM loan_master)
  WHERE rn = 1
)
SELECT l.loan_id, l.customer_id, l.product_code,
  count(DISTINCT d.month_end_date) AS months_reported,
  min(d.month_end_date) AS first_month, max(d.month_end_date) AS last_month
FROM l JOIN dpd_history d ON d.loan_id = l.loan_id
GROUP BY l.loan_id, l.customer_id, l.product_code
