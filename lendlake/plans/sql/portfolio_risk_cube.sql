WITH loans AS (
  SELECT * FROM loan_master QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY load_date DESC) = 1
),
customers AS (
  SELECT * FROM customer_master QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_date DESC) = 1
),
held AS (
  SELECT b.month_end_date, l.customer_id, l.product_code, upper(trim(c.state)) AS state, b.outstanding_principal AS amount, b.dpd
  FROM (SELECT DISTINCT ON (loan_id, month_end_date) * FROM account_portfolio_monthly) b
  LEFT JOIN loans l ON l.loan_id = b.loan_id LEFT JOIN customers c ON c.customer_id = l.customer_id
),
cube AS (
  SELECT month_end_date, ['STATE_PRODUCT', 'STATE', 'PRODUCT', 'TOTAL'][grouping(state, product_code) + 1] AS level, state, product_code,
         count(*) AS loans, count(DISTINCT customer_id) AS customers, coalesce(sum(amount), 0) AS outstanding,
         coalesce(sum(amount) FILTER (dpd >= 90), 0) AS outstanding_90
  FROM held GROUP BY GROUPING SETS ((month_end_date, state, product_code), (month_end_date, state), (month_end_date, product_code), (month_end_date))
)
SELECT *, outstanding_90 / nullif(outstanding, 0) * 100 AS par90_pct FROM cube
