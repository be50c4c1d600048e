WITH months AS (
  SELECT * FROM dpd_history QUALIFY row_number() OVER (PARTITION BY loan_id, month_end_date ORDER BY load_date DESC) = 1
),
scored AS (
  SELECT *, year(run_date) * 12 + month(run_date) AS n FROM score_runs
  QUALIFY row_number() OVER (PARTITION BY model_version, run_date, loan_id ORDER BY load_date DESC) = 1
),
bad AS (
  SELECT loan_id, year(d) * 12 + month(d) AS n FROM (
    SELECT loan_id, month_end_date AS d FROM months WHERE dpd >= 90
    UNION ALL SELECT loan_id, settlement_date FROM settlement_cases UNION ALL SELECT loan_id, writeoff_date FROM write_off_data)
),
judged AS (
  SELECT s.model_version, s.run_date, h.h, s.score, s.loan_id, coalesce(bool_or(b.n <= s.n + h.h), false) AS defaulted
  FROM scored s CROSS JOIN (VALUES (3), (6), (12)) h(h) LEFT JOIN bad b ON b.loan_id = s.loan_id AND b.n > s.n
  WHERE s.n + h.h <= (SELECT max(year(month_end_date) * 12 + month(month_end_date)) FROM dpd_history)
  GROUP BY ALL
),
runs AS (
  SELECT model_version, run_date, h, count(score) AS loans, count(*) - count(score) AS unscored, count_if(defaulted AND score IS NOT NULL) AS defaults
  FROM judged GROUP BY ALL
),
ranked AS (
  SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY model_version, run_date, h, score) - 1) / 2 AS place,
         count_if(defaulted) OVER w AS bad_so_far, count_if(NOT defaulted) OVER w AS good_so_far
  FROM judged WHERE score IS NOT NULL WINDOW w AS (PARTITION BY model_version, run_date, h ORDER BY score)
),
-- The mean rank of the defaulted loans gives the area under the curve.
measured AS (
  SELECT r.model_version, r.run_date, r.h, r.loans, r.unscored, r.defaults, sum(CASE WHEN k.defaulted THEN k.place END) AS places,
         max(k.bad_so_far / nullif(r.defaults, 0) - k.good_so_far / nullif(r.loans - r.defaults, 0)) AS ks
  FROM runs r LEFT JOIN ranked k ON k.model_version = r.model_version AND k.run_date = r.run_date AND k.h = r.h GROUP BY ALL
),
areas AS (
  SELECT *, 1 - (places - defaults * (defaults + 1) / 2) / nullif(defaults * (loans - defaults), 0) AS auc FROM measured
)
SELECT model_version, run_date, h AS horizon_months, loans, unscored, defaults, defaults / nullif(loans, 0) AS default_rate, auc, 2 * auc - 1 AS gini, ks FROM areas
