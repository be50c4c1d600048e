-- Standardised loan inputs, population deviation over all rows.
WITH t AS (
WITH d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id, month_end_date ORDER BY load_date DESC) AS rn FROM dpd_history
  ) WHERE rn = 1
), w AS (
  SELECT loan_id, max(CASE WHEN dpd >= 90 THEN 1 ELSE 0 END) AS dpd90_flag
  FROM d WHERE mob BETWEEN 7 AND 18 GROUP BY loan_id
), f AS (
  SELECT w.loan_id, w.dpd90_flag,
    CASE WHEN EXISTS (SELECT 1 FROM settlement_cases s WHERE s.loan_id = w.loan_id) THEN 1 ELSE 0 END AS settlement_flag,
    CASE WHEN EXISTS (SELECT 1 FROM write_off_data o WHERE o.loan_id = w.loan_id) THEN 1 ELSE 0 END AS writeoff_flag
  FROM w
)
SELECT loan_id, dpd90_flag, settlement_flag, writeoff_flag,
  greatest(dpd90_flag, settlement_flag, writeoff_flag) AS target_default
FROM f
), l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY load_date DESC) AS rn FROM loan_master)
  WHERE rn = 1
), b AS (
  SELECT customer_id, bureau_score FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
        ORDER BY bureau_pull_date DESC, load_date DESC, bureau_score DESC NULLS LAST) AS rn
    FROM bureau_cibil WHERE upper(trim(bureau_agency)) = 'CIBIL'
  ) WHERE rn = 1 AND bureau_score IS NOT NULL
), vb AS (
  SELECT t.loan_id, l.disbursement_date, CAST(t.target_default AS INT) AS label, b.bureau_score,
    (900 - b.bureau_score) / 600.0 AS pd,
    CAST(l.sanction_amount AS DOUBLE) AS sanction_amount, CAST(l.interest_rate AS DOUBLE) AS interest_rate,
    CAST(l.tenure_months AS DOUBLE) AS tenure_months
  FROM t JOIN l ON t.loan_id = l.loan_id JOIN b ON l.customer_id = b.customer_id
), s AS (
  SELECT avg(bureau_score) AS m1, stddev_pop(bureau_score) AS s1, avg(sanction_amount) AS m2, stddev_pop(sanction_amount) AS s2,
    avg(interest_rate) AS m3, stddev_pop(interest_rate) AS s3, avg(tenure_months) AS m4, stddev_pop(tenure_months) AS s4 FROM vb
)
SELECT loan_id,
  CASE WHEN bureau_score IS NULL THEN NULL WHEN s1 = 0 THEN 0.0 ELSE (bureau_score - m1) / s1 END AS z_bureau_score,
  CASE WHEN sanction_amount IS NULL THEN NULL WHEN s2 = 0 THEN 0.0 ELSE (sanction_amount - m2) / s2 END AS z_sanction_amount,
  CASE WHEN interest_rate IS NULL THEN NULL WHEN s3 = 0 THEN 0.0 ELSE (interest_rate - m3) / s3 END AS z_interest_rate,
  CASE WHEN tenure_months IS NULL THEN NULL WHEN s4 = 0 THEN 0.0 ELSE (tenure_months - m4) / s4 END AS z_tenure_months
FROM vb, s
