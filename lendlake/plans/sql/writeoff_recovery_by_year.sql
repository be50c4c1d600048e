-- Write-off and recovery totals and recovery rate by write-off year and type.
SELECT CAST(date_trunc('year', writeoff_date) AS DATE) AS writeoff_year, writeoff_type, count(*) AS cases,
  CAST(sum(writeoff_amount) AS DECIMAL(28,2)) AS total_writeoff,
  CAST(sum(recovery_amount) AS DECIMAL(28,2)) AS total_recovery,
  round(100.0 * sum(recovery_amount) / nullif(sum(writeoff_amount), 0), 2) AS recovery_rate_pct
FROM write_off_data GROUP BY 1, 2 ORDER BY 1, 2
