-- Monitoring decile table with the absolute KS gap.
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
), p AS (
  SELECT label, row_number() OVER (ORDER BY pd DESC, loan_id) - 1 AS i, count(*) OVER () AS n FROM vb
), d AS (
  SELECT CAST(least(10, 1 + (10 * i) // (n - 1)) AS INT) AS decile, label FROM p
), g AS (
  SELECT r.range AS decile, count(d.decile) AS n, count(*) FILTER (WHERE d.label = 1) AS bads
  FROM range(1, 11) r LEFT JOIN d ON d.decile = r.range GROUP BY r.range
), c AS (
  SELECT decile, n, bads, n - bads AS goods, greatest(sum(bads) OVER (), 1) AS TB,
    sum(bads) OVER (ORDER BY decile) AS cb, sum(n - bads) OVER (ORDER BY decile) AS cg, sum(n) OVER () AS NN FROM g
)
SELECT CAST(decile AS INT) AS decile, n, bads, goods, round(100.0 * bads / greatest(n, 1), 2) AS bad_rate_pct,
  round(100.0 * cb / TB, 2) AS cum_bad_pct, round(100.0 * cg / greatest(NN - TB, 1), 2) AS cum_good_pct,
  round(100.0 * abs(cb * greatest(NN - TB, 1) - cg * TB) / (TB * greatest(NN - TB, 1)), 2) AS ks_pct
FROM c ORDER BY decile
