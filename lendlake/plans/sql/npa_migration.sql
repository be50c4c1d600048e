-- Accounts, outstanding, provision and provision coverage by month and asset class.
WITH p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id, month_end_date) AS rn FROM account_portfolio_monthly
  ) WHERE rn = 1
)
SELECT month_end_date, asset_class, count(*) AS accounts,
  CAST(sum(outstanding_principal) AS DECIMAL(28,2)) AS total_outstanding,
  CAST(sum(provision_amount) AS DECIMAL(28,2)) AS total_provision,
  round(100.0 * sum(provision_amount) / nullif(sum(outstanding_principal), 0), 2) AS pcr_pct
FROM p GROUP BY 1, 2 ORDER BY 1, 2
