-- Latest monthly balance snapshot per loan.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY month_end_date DESC, load_date DESC) AS rn
  FROM account_portfolio_monthly
) WHERE rn = 1
