-- Cases, total write-off and recovery in lakh and overall recovery rate.
SELECT count(*) AS cases,
  CAST(round(coalesce(sum(coalesce(writeoff_amount, 0)), 0) / 100000, 2) AS DOUBLE) AS total_writeoff_lakh,
  CAST(round(coalesce(sum(coalesce(recovery_amount, 0)), 0) / 100000, 2) AS DOUBLE) AS total_recovery_lakh,
  round(100.0 * coalesce(sum(coalesce(recovery_amount, 0)), 0) / greatest(coalesce(sum(coalesce(writeoff_amount, 0)), 0), 1), 1) AS recovery_rate_pct
FROM write_off_data
