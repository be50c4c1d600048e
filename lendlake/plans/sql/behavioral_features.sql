-- Per-loan repayment behaviour over the current (loan, month) rows.
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id, month_end_date ORDER BY load_date DESC) AS rn FROM dpd_history
  ) WHERE rn = 1
), a AS (
  SELECT loan_id,
    max(dpd) AS max_dpd_ever,
    max(overdue_amount) AS max_overdue_amount,
    coalesce(sum(overdue_amount), 0) AS total_overdue_amount,
    count(*) FILTER (WHERE bounce_flag) AS total_bounces,
    count(mob) AS total_mob,
    max(mob) AS max_mob,
    coalesce(max(dpd) FILTER (WHERE mob <= 12), 0) AS max_dpd_12m_mob,
    coalesce(max(dpd) FILTER (WHERE mob <= 6), 0) AS max_dpd_6m_mob,
    max(mob) FILTER (WHERE dpd > 0) AS last_delinq,
    max(CASE WHEN upper(trim(asset_class)) IN ('NPA','D1','D2','D3','LOSS') THEN 1 ELSE 0 END) AS ever_npa_flag
  FROM d GROUP BY loan_id
)
SELECT loan_id, max_dpd_ever, max_overdue_amount,
  CAST(total_overdue_amount AS DECIMAL(28,2)) AS total_overdue_amount,
  total_bounces, total_mob, max_mob,
  CASE WHEN total_mob > 0 THEN total_bounces / total_mob ELSE 0 END AS bounce_rate,
  max_dpd_12m_mob, max_dpd_6m_mob,
  coalesce(last_delinq, 999) AS last_delinq_mob,
  CASE WHEN last_delinq IS NULL THEN 999 ELSE max_mob - last_delinq END AS months_since_last_delinquency,
  ever_npa_flag,
  CASE WHEN (CASE WHEN total_mob > 0 THEN total_bounces / total_mob ELSE 0 END) >= 0.25 THEN 1 ELSE 0 END AS chronic_delinquent,
  CASE WHEN max_dpd_6m_mob >= 30 THEN 1 ELSE 0 END AS recent_stress_flag
FROM a
