-- Drift report: PSI, two-sample KS, status and alert per monitored feature.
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
), lv AS (
  UNPIVOT (SELECT disbursement_date, pd, CAST(bureau_score AS DOUBLE) AS bureau_score, sanction_amount, interest_rate, tenure_months FROM vb)
  ON pd, bureau_score, sanction_amount, interest_rate, tenure_months INTO NAME feature VALUE value
), sets AS (
  SELECT feature, value, CASE WHEN disbursement_date < DATE '2023-01-01' THEN 'b' ELSE 'c' END AS s
  FROM lv WHERE disbursement_date IS NOT NULL AND value IS NOT NULL
), sizes AS (
  SELECT feature, count(*) FILTER (WHERE s = 'b') AS nb, count(*) FILTER (WHERE s = 'c') AS nc FROM sets GROUP BY feature
), edges AS (
  SELECT feature, list_sort(list_distinct(quantile_cont(value, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e
  FROM sets WHERE s = 'b' GROUP BY feature
), binned AS (
  SELECT x.feature, x.s, len(list_filter(e.e[2:len(e.e) - 1], lambda v: v <= x.value)) AS bin
  FROM sets x JOIN edges e ON x.feature = e.feature WHERE x.value >= e.e[1] AND x.value <= e.e[len(e.e)]
), bins AS (
  SELECT feature, unnest(range(0, len(e) - 1)) AS bin, len(e) AS ne FROM edges
), sh AS (
  SELECT b.feature, b.ne,
    coalesce(count(*) FILTER (WHERE x.s = 'b'), 0) / z.nb AS pb, coalesce(count(*) FILTER (WHERE x.s = 'c'), 0) / z.nc AS pc
  FROM bins b JOIN sizes z ON z.feature = b.feature LEFT JOIN binned x ON x.feature = b.feature AND x.bin = b.bin
  GROUP BY b.feature, b.bin, b.ne, z.nb, z.nc
), psi AS (
  SELECT feature, CASE WHEN max(ne) < 3 THEN 0.0 ELSE sum((CASE WHEN pc = 0 THEN 0.0001 ELSE pc END - CASE WHEN pb = 0 THEN 0.0001 ELSE pb END)
      * ln(CASE WHEN pc = 0 THEN 0.0001 ELSE pc END / CASE WHEN pb = 0 THEN 0.0001 ELSE pb END)) END AS psi
  FROM sh GROUP BY feature
), ks AS (
  SELECT feature, max(abs(cb / nb - cc / nc)) AS d, max(nb) AS nb, max(nc) AS nc FROM (
    SELECT g.feature, sum(g.b) OVER (PARTITION BY g.feature ORDER BY g.value) AS cb,
      sum(g.c) OVER (PARTITION BY g.feature ORDER BY g.value) AS cc, z.nb, z.nc
    FROM (SELECT feature, value, count(*) FILTER (WHERE s = 'b') AS b, count(*) FILTER (WHERE s = 'c') AS c FROM sets GROUP BY 1, 2) g
    JOIN sizes z ON z.feature = g.feature
  ) GROUP BY feature
), kp AS (
  SELECT feature, nb, nc, d, d * sqrt(nb * nc / (nb + nc)) AS t FROM ks
), pv AS (
  SELECT feature, nb, nc, d, t, least(1.0, greatest(0.0, CASE WHEN t <= 0 THEN 1.0
      WHEN t < 1 THEN 1 - sqrt(2 * pi()) / t * (SELECT sum(exp(-((2 * k - 1) ^ 2) * pi() ^ 2 / (8 * t * t))) FROM range(1, 101) r(k))
      ELSE 2 * (SELECT sum((-1.0) ^ (k - 1) * exp(-2 * k * k * t * t)) FROM range(1, 101) r(k)) END)) AS p
  FROM kp
), dr AS (
  SELECT z.feature, z.nb >= 5 AND z.nc >= 5 AS ok, s.psi AS psi_v, v.d, v.p FROM sizes z JOIN psi s ON s.feature = z.feature JOIN pv v ON v.feature = z.feature
)
SELECT feature, CASE WHEN ok THEN round(psi_v, 4) ELSE 0.0 END AS psi,
  CASE WHEN NOT ok THEN 'INSUFFICIENT_DATA' WHEN psi_v < 0.10 THEN 'STABLE' WHEN psi_v < 0.20 THEN 'MONITOR' ELSE 'RETRAIN' END AS status,
  CASE WHEN ok THEN round(d, 4) END AS ks_stat, CASE WHEN ok THEN round(p, 4) END AS ks_pval,
  CASE WHEN ok THEN psi_v > 0.20 OR p < 0.05 ELSE false END AS alert
FROM dr ORDER BY 2 DESC, feature
