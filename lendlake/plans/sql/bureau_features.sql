-- Bureau features from each customer's latest CIBIL pull.
WITH pick AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
        ORDER BY bureau_pull_date DESC, load_date DESC, bureau_score DESC NULLS LAST) AS rn
    FROM bureau_cibil WHERE upper(trim(bureau_agency)) = 'CIBIL'
  ) WHERE rn = 1
)
SELECT customer_id,
  CAST(bureau_score AS DOUBLE) AS bureau_score,
  CASE WHEN bureau_score > 0 AND bureau_score <= 599 THEN 1
       WHEN bureau_score > 599 AND bureau_score <= 649 THEN 2
       WHEN bureau_score > 649 AND bureau_score <= 699 THEN 3
       WHEN bureau_score > 699 AND bureau_score <= 749 THEN 4
       WHEN bureau_score > 749 AND bureau_score <= 900 THEN 5 END AS bureau_score_band_num,
  CAST(credit_utilisation_pct AS DOUBLE) AS credit_utilisation_pct,
  CAST(total_outstanding AS DOUBLE) AS total_outstanding,
  CAST(recent_enquiries_6m AS DOUBLE) AS recent_enquiries_6m,
  CASE WHEN max_dpd_12m >= 90 THEN 1 ELSE 0 END AS ever_dpd90_12m,
  CASE WHEN max_dpd_24m >= 90 THEN 1 ELSE 0 END AS ever_dpd90_24m,
  CASE WHEN written_off_accounts > 0 THEN 1 ELSE 0 END AS has_writeoff,
  CASE WHEN recent_enquiries_3m >= 3 THEN 1 ELSE 0 END AS high_enquiry_flag,
  CASE WHEN oldest_account_vintage_months >= 60 THEN 1 ELSE 0 END AS long_vintage_flag,
  CASE WHEN suit_filed_flag THEN 1 ELSE 0 END AS suit_filed_flag,
  CASE WHEN wilful_default_flag THEN 1 ELSE 0 END AS wilful_default_flag,
  CASE WHEN total_tradelines > 0 THEN CAST(unsecured_tradelines AS DOUBLE) / total_tradelines ELSE 0 END AS unsecured_mix_ratio,
  CASE WHEN total_tradelines > 0 THEN CAST(recent_enquiries_6m AS DOUBLE) / total_tradelines
       ELSE CAST(recent_enquiries_6m AS DOUBLE) END AS enquiry_per_tradeline
FROM pick
