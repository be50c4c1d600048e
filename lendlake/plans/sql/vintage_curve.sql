-- 90+ DPD rate by disbursement quarter and month on book, months 7 to 18.
WITH d AS (
  SELECT loan_id, coalesce(dpd, 0) AS dpd, coalesce(mob, 0) AS mob FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id, month_end_date ORDER BY load_date DESC) AS rn FROM dpd_history
  ) WHERE rn = 1
), l AS (
  SELECT loan_id, disbursement_date FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY load_date DESC) AS rn FROM loan_master
  ) WHERE rn = 1
), j AS (
  SELECT CASE WHEN l.disbursement_date IS NULL THEN 'NaT'
              ELSE CAST(year(l.disbursement_date) AS VARCHAR) || 'Q' || CAST(quarter(l.disbursement_date) AS VARCHAR) END AS vintage,
         d.mob, d.dpd
  FROM d LEFT JOIN l ON d.loan_id = l.loan_id WHERE d.mob BETWEEN 7 AND 18
)
SELECT vintage, CAST(mob AS INT) AS mob, count(*) AS accounts,
  100.0 * count(*) FILTER (WHERE dpd >= 90) / count(*) AS dpd90_rate
FROM j GROUP BY 1, 2
