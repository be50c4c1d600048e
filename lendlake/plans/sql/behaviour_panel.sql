WITH states AS (
  SELECT *, year(month_end_date) * 12 + month(month_end_date) AS n FROM dpd_history
  QUALIFY row_number() OVER (PARTITION BY loan_id, n ORDER BY month_end_date DESC, load_date DESC) = 1
),
closed AS (
  SELECT loan_id, year(d) * 12 + month(d) AS n
  FROM (SELECT loan_id, settlement_date AS d FROM settlement_cases UNION ALL SELECT loan_id, writeoff_date FROM write_off_data)
),
-- Months that begin a series of late ones.
begins AS (
  SELECT s.loan_id, s.n FROM states s WHERE s.dpd > 0 AND (s.loan_id, s.n - 1) NOT IN (SELECT (loan_id, n) FROM states WHERE dpd > 0)
),
past AS (
  SELECT s.loan_id, s.n, count(*) AS months_12m, max(p.dpd) FILTER (p.n > s.n - 3) AS max_dpd_3m, max(p.dpd) AS max_dpd_12m, count(*) FILTER (p.bounce_flag) AS bounces_12m
  FROM states s JOIN states p ON p.loan_id = s.loan_id AND p.n > s.n - 12 AND p.n <= s.n GROUP BY ALL
),
series AS (
  SELECT s.loan_id, s.n, s.n + 1 - max(b.n) AS months FROM states s JOIN begins b ON b.loan_id = s.loan_id AND b.n <= s.n WHERE s.dpd > 0 GROUP BY s.loan_id, s.n
),
defaults AS (
  SELECT DISTINCT s.loan_id, s.n FROM states s
  JOIN (SELECT loan_id, n FROM states WHERE dpd >= 90 UNION ALL FROM closed) b ON b.loan_id = s.loan_id AND b.n > s.n AND b.n <= s.n + 12
)
SELECT s.loan_id, CAST(date_trunc('month', s.month_end_date) AS DATE) AS month, s.dpd, s.mob, p.months_12m, p.max_dpd_3m, p.max_dpd_12m, p.bounces_12m,
       coalesce(r.months, 0) AS delinquent_months,
       CASE WHEN s.n <= (SELECT max(n) - 12 FROM states) THEN CAST(d.n IS NOT NULL AS INT) END AS default_next_12m
FROM states s JOIN past p USING (loan_id, n) LEFT JOIN series r USING (loan_id, n) LEFT JOIN defaults d ON d.loan_id = s.loan_id AND d.n = s.n
