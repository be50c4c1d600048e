-- Settled cases and average, minimum and maximum waiver percentage.
SELECT count(*) AS cases,
  avg(CAST(coalesce(waiver_percentage, 0) AS DOUBLE)) AS avg_waiver_pct,
  min(CAST(coalesce(waiver_percentage, 0) AS DOUBLE)) AS min_waiver_pct,
  max(CAST(coalesce(waiver_percentage, 0) AS DOUBLE)) AS max_waiver_pct
FROM settlement_cases
