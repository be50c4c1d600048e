-- Loan count, AUM in crore, average ticket in lakh, average rate and tenure, loans by status.
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY load_date DESC) AS rn FROM loan_master)
  WHERE rn = 1
), s AS (
  SELECT loan_status, count(*) AS loans FROM l WHERE loan_status IS NOT NULL GROUP BY 1
)
SELECT count(*) AS loans,
  CAST(round(sum(sanction_amount) / 10000000, 2) AS DOUBLE) AS total_aum_cr,
  CAST(round(avg(sanction_amount) / 100000, 2) AS DOUBLE) AS avg_ticket_lakh,
  CAST(round(avg(interest_rate), 2) AS DOUBLE) AS avg_interest_rate,
  round(avg(tenure_months), 1) AS avg_tenure_months,
  (SELECT list({'loan_status': loan_status, 'loans': loans} ORDER BY loans DESC, loan_status) FROM s) AS status_counts
FROM l
