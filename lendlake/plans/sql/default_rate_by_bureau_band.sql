-- Default rate by text band of the borrower's latest CIBIL score.
WITH t AS (
WITH l AS (
  SELECT loan_id, customer_id,
    CAST(disbursement_date + INTERVAL 6 MONTH AS DATE) AS observation_date,
    CAST(disbursement_date + INTERVAL 18 MONTH AS DATE) AS performance_end_date
  FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY load_date DESC) AS rn FROM loan_master)
  WHERE rn = 1 AND disbursement_date IS NOT NULL
), d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id, month_end_date ORDER BY load_date DESC) AS rn FROM dpd_history
  ) WHERE rn = 1
), w AS (
  SELECT l.loan_id, l.customer_id, l.observation_date,
    max(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END) AS dpd30_flag,
    max(CASE WHEN dpd >= 60 THEN 1 ELSE 0 END) AS dpd60_flag,
    max(CASE WHEN dpd >= 90 THEN 1 ELSE 0 END) AS dpd90_flag,
    coalesce(max(dpd), 0) AS max_dpd_in_window
  FROM l JOIN d ON d.loan_id = l.loan_id
   AND d.month_end_date > l.observation_date AND d.month_end_date <= l.performance_end_date
  GROUP BY l.loan_id, l.customer_id, l.observation_date
), f AS (
  SELECT w.*,
    CASE WHEN EXISTS (SELECT 1 FROM settlement_cases s WHERE s.loan_id = w.loan_id) THEN 1 ELSE 0 END AS settlement_flag,
    CASE WHEN EXISTS (SELECT 1 FROM write_off_data o WHERE o.loan_id = w.loan_id) THEN 1 ELSE 0 END AS writeoff_flag
  FROM w
)
SELECT loan_id, customer_id, observation_date, dpd30_flag, dpd60_flag, dpd90_flag, max_dpd_in_window,
  settlement_flag, writeoff_flag, greatest(dpd90_flag, settlement_flag, writeoff_flag) AS target_default
FROM f
), b AS (
  SELECT customer_id, bureau_score FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
        ORDER BY bureau_pull_date DESC, load_date DESC, bureau_score DESC NULLS LAST) AS rn
    FROM bureau_cibil WHERE upper(trim(bureau_agency)) = 'CIBIL'
  ) WHERE rn = 1
), j AS (
  SELECT t.target_default,
    CASE WHEN b.bureau_score >= 750 THEN 'Prime (750+)'
         WHEN b.bureau_score >= 700 THEN 'Near-Prime (700-749)'
         WHEN b.bureau_score >= 650 THEN 'Subprime (650-699)'
         WHEN b.bureau_score >= 600 THEN 'Deep-Subprime (600-649)'
         ELSE 'High-Risk (<600)' END AS bureau_score_band
  FROM t JOIN b ON t.customer_id = b.customer_id
)
SELECT bureau_score_band, count(*) AS total, CAST(sum(target_default) AS BIGINT) AS defaults,
  round(100.0 * sum(target_default) / count(*), 2) AS default_rate_pct
FROM j GROUP BY 1
