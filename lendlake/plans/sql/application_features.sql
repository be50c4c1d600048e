-- Per-customer application features from the latest application and income verification.
WITH a AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
                                 ORDER BY application_date DESC NULLS FIRST, application_id DESC) AS rn
    FROM application_form
  ) WHERE rn = 1
), j AS (
  SELECT a.*, i.mismatch_flag, i.verified_income, i.itr_assessed_income,
    CASE WHEN a.co_applicant_flag THEN 1 ELSE 0 END AS co_flag
  FROM a LEFT JOIN income_documents i ON a.customer_id = i.customer_id
), e AS (
  SELECT *, CAST(CASE WHEN co_flag = 1 THEN declared_income + coalesce(co_applicant_income, 0)
                      ELSE declared_income END AS DOUBLE) AS effective_income FROM j
)
SELECT customer_id, application_id,
  CASE upper(trim(employment_type))
    WHEN 'SALARIED - GOVERNMENT' THEN 1 WHEN 'SALARIED - PSU' THEN 1
    WHEN 'SALARIED - MNC' THEN 2 WHEN 'SALARIED - PRIVATE' THEN 2
    WHEN 'SELF EMPLOYED - PROFESSIONAL' THEN 3 WHEN 'BUSINESS - PROPRIETORSHIP' THEN 3
    WHEN 'BUSINESS - PARTNERSHIP' THEN 3 WHEN 'BUSINESS - PRIVATE LIMITED' THEN 3
    WHEN 'BUSINESS - LLP' THEN 3 WHEN 'CONTRACT EMPLOYEE' THEN 4 WHEN 'FREELANCER' THEN 5
    ELSE 4 END AS employment_risk_rank,
  CASE WHEN mismatch_flag THEN 1 ELSE 0 END AS mismatch_flag,
  co_flag AS co_applicant_flag,
  CASE WHEN foir > 0.60 THEN 1 ELSE 0 END AS high_foir_flag,
  CASE WHEN ltv_ratio > 0.85 THEN 1 ELSE 0 END AS high_ltv_flag,
  CASE WHEN work_experience_years < 2 THEN 1 ELSE 0 END AS low_experience,
  CASE WHEN verified_income > 0 THEN CAST(declared_income AS DOUBLE) / CAST(verified_income AS DOUBLE) ELSE 1.0 END AS declared_to_verified_ratio,
  CASE WHEN declared_income > 0 THEN CAST(coalesce(itr_assessed_income, 0) AS DOUBLE) / CAST(declared_income AS DOUBLE) ELSE 0 END AS itr_to_declared_ratio,
  effective_income,
  CASE WHEN effective_income > 0 THEN CAST(coalesce(requested_amount, 0) AS DOUBLE) / effective_income ELSE 0 END AS loan_to_income_ratio
FROM e
