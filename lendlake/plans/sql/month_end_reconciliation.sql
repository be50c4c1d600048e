WITH months AS (
  SELECT * FROM dpd_history QUALIFY row_number() OVER (PARTITION BY loan_id, month_end_date ORDER BY load_date DESC) = 1
),
balances AS (
  SELECT DISTINCT ON (loan_id, month_end_date) * FROM account_portfolio_monthly
),
pairs AS (
  SELECT coalesce(m.loan_id, b.loan_id) AS loan_id, coalesce(m.month_end_date, b.month_end_date) AS month_end_date,
         m.loan_id IS NULL AS no_history, b.loan_id IS NULL AS no_balance, m.dpd, b.dpd AS portfolio_dpd,
         m.asset_class, b.asset_class AS portfolio_asset_class, b.write_off_flag, b.outstanding_principal,
         coalesce(b.month_end_date >= (SELECT min(w.writeoff_date) FROM write_off_data w WHERE w.loan_id = b.loan_id), false) AS registered
  FROM months m FULL JOIN balances b ON m.loan_id = b.loan_id AND m.month_end_date = b.month_end_date
),
judged AS (
  SELECT *, list_filter([
      CASE WHEN NOT no_history AND NOT no_balance AND upper(trim(asset_class)) IS DISTINCT FROM upper(trim(portfolio_asset_class)) THEN 'ASSET_CLASS' END,
      CASE WHEN NOT no_history AND NOT no_balance AND dpd IS DISTINCT FROM portfolio_dpd THEN 'DPD' END,
      CASE WHEN no_history THEN 'NOT_IN_DPD_HISTORY' END,
      CASE WHEN no_balance THEN 'NOT_IN_PORTFOLIO' END,
      CASE WHEN NOT no_balance AND coalesce(write_off_flag, false) <> registered THEN 'WRITE_OFF' END], lambda x: x IS NOT NULL) AS breaks
  FROM pairs
)
SELECT loan_id, month_end_date, breaks, dpd, portfolio_dpd, asset_class, portfolio_asset_class, write_off_flag, outstanding_principal
FROM judged
WHERE len(breaks) > 0
  AND month_end_date >= (SELECT min(month_end_date) FROM dpd_history) AND month_end_date >= (SELECT min(month_end_date) FROM account_portfolio_monthly)
  AND month_end_date <= (SELECT max(month_end_date) FROM dpd_history) AND month_end_date <= (SELECT max(month_end_date) FROM account_portfolio_monthly)
