-- Records, loans, worst DPD and shares of delinquent and 90+ records of the current history.
WITH d AS (
  SELECT loan_id, coalesce(dpd, 0) AS dpd FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id, month_end_date ORDER BY load_date DESC) AS rn FROM dpd_history
  ) WHERE rn = 1
)
SELECT count(*) AS total_records, count(DISTINCT loan_id) AS unique_loans, max(dpd) AS max_dpd,
  round(100.0 * count(*) FILTER (WHERE dpd > 0) / count(*), 2) AS pct_dpd_gt0,
  round(100.0 * count(*) FILTER (WHERE dpd >= 90) / count(*), 2) AS pct_dpd_ge90
FROM d
