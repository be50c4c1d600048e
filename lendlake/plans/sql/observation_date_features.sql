WITH loans AS (
  SELECT * FROM loan_master QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY load_date DESC) = 1
),
months AS (
  SELECT * FROM dpd_history QUALIFY row_number() OVER (PARTITION BY loan_id, month_end_date ORDER BY load_date DESC) = 1
),
spine AS (
  SELECT l.loan_id, l.customer_id, l.sanction_amount, l.interest_rate, l.tenure_months,
         CAST(l.disbursement_date + INTERVAL 6 MONTH AS DATE) AS observation_date,
         max(CASE WHEN m.dpd >= 90 OR l.loan_id IN (SELECT loan_id FROM settlement_cases)
                    OR l.loan_id IN (SELECT loan_id FROM write_off_data) THEN 1 ELSE 0 END) AS target_default
  FROM loans l JOIN months m ON m.loan_id = l.loan_id
   AND m.month_end_date > l.disbursement_date + INTERVAL 6 MONTH
   AND m.month_end_date <= l.disbursement_date + INTERVAL 18 MONTH
  GROUP BY ALL
),
known_months AS (
  SELECT s.loan_id, d.month_end_date, d.dpd
  FROM spine s JOIN dpd_history d ON d.loan_id = s.loan_id AND d.month_end_date <= s.observation_date AND d.load_date <= s.observation_date
  QUALIFY row_number() OVER (PARTITION BY s.loan_id, d.month_end_date ORDER BY d.load_date DESC) = 1
),
history AS (
  SELECT loan_id, count(*) AS months_reported, max(dpd) AS max_dpd FROM known_months GROUP BY loan_id
),
last_month AS (
  SELECT loan_id, dpd AS last_dpd FROM known_months
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY month_end_date DESC) = 1
),
bounced AS (
  SELECT s.loan_id, count(DISTINCT t.txn_id) AS bounces
  FROM spine s JOIN repayment_transactions t ON t.loan_id = s.loan_id
   AND t.txn_date <= s.observation_date AND t.load_date <= s.observation_date AND t.bounce_flag
  GROUP BY s.loan_id
),
pulls AS (
  SELECT s.loan_id, b.bureau_pull_date, b.bureau_score
  FROM spine s JOIN bureau_cibil b ON b.customer_id = s.customer_id AND b.bureau_pull_date <= s.observation_date
   AND upper(trim(b.bureau_agency)) = 'CIBIL'
  QUALIFY row_number() OVER (PARTITION BY s.loan_id ORDER BY b.bureau_pull_date DESC, b.load_date DESC, b.bureau_score DESC NULLS LAST) = 1
),
applications AS (
  SELECT s.loan_id, a.application_id, a.foir
  FROM spine s JOIN application_form a ON a.customer_id = s.customer_id AND a.application_date <= s.observation_date
  QUALIFY row_number() OVER (PARTITION BY s.loan_id ORDER BY a.application_date DESC, a.application_id DESC) = 1
)
SELECT s.loan_id, s.observation_date, s.target_default, s.sanction_amount, s.interest_rate, s.tenure_months,
       coalesce(h.months_reported, 0) AS months_reported, h.max_dpd, m.last_dpd, coalesce(b.bounces, 0) AS bounces,
       p.bureau_pull_date, p.bureau_score, a.application_id, a.foir
FROM spine s
LEFT JOIN history h USING (loan_id)
LEFT JOIN last_month m USING (loan_id)
LEFT JOIN bounced b USING (loan_id)
LEFT JOIN pulls p USING (loan_id)
LEFT JOIN applications a USING (loan_id)
