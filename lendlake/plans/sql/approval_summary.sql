-- Shares auto-approved, approved including scrutiny, and declined.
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
), sc AS (
  SELECT loan_id, pd, CASE WHEN pd IS NULL THEN NULL ELSE round(least(900.0, greatest(200.0,
      800 + (20 / ln(2)) * (ln(50) + ln((1 - least(greatest(pd, 0.000001), 0.999999)) / least(greatest(pd, 0.000001), 0.999999))))), 1) END AS score
  FROM vb
), sb AS (SELECT CASE WHEN score >= 750 AND score <= 900 THEN 'A1' WHEN score >= 700 AND score <= 749 THEN 'A2'
       WHEN score >= 650 AND score <= 699 THEN 'B1' WHEN score >= 600 AND score <= 649 THEN 'B2'
       WHEN score >= 550 AND score <= 599 THEN 'C' ELSE 'D' END AS band FROM sc)
SELECT count(*) AS total, count(*) FILTER (WHERE band = 'A1') AS auto_approve,
  round(100.0 * count(*) FILTER (WHERE band = 'A1') / count(*), 1) AS auto_approve_pct,
  count(*) FILTER (WHERE band IN ('A1','A2','B1')) AS approve,
  round(100.0 * count(*) FILTER (WHERE band IN ('A1','A2','B1')) / count(*), 1) AS approve_pct,
  count(*) FILTER (WHERE band = 'D') AS decline,
  round(100.0 * count(*) FILTER (WHERE band = 'D') / count(*), 1) AS decline_pct
FROM sb
