-- Tie-aware AUC and Gini of the stand-in probability.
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
), g AS (
  SELECT pd AS threshold, count(*) FILTER (WHERE label = 1) AS bads, count(*) FILTER (WHERE label <> 1) AS goods FROM vb GROUP BY pd
), r AS (
  SELECT threshold, bads, goods,
    sum(bads) OVER (ORDER BY threshold DESC) AS tp, sum(goods) OVER (ORDER BY threshold DESC) AS fp,
    sum(bads) OVER () AS B, sum(goods) OVER () AS G
  FROM g
), a AS (
  SELECT max(B) AS n_bad, max(G) AS n_good, sum(bads * (G - fp + 0.5 * goods)) AS pairs FROM r
)
SELECT CAST(n_bad AS BIGINT) AS n_bad, CAST(n_good AS BIGINT) AS n_good,
  CASE WHEN n_bad > 0 AND n_good > 0 THEN pairs / (n_bad * n_good) END AS auc,
  CASE WHEN n_bad > 0 AND n_good > 0 THEN 2 * pairs / (n_bad * n_good) - 1 END AS gini
FROM a
