-- Balanced class weights over the months-on-book labels.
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
)
SELECT CAST(target_default AS INT) AS target_default, count(*) AS rows, sum(count(*)) OVER () / (2.0 * count(*)) AS weight
FROM t GROUP BY target_default ORDER BY 1
