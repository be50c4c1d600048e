-- Stored-value frequencies of the main demographic columns of current customers.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY load_date DESC) AS rn
                 FROM customer_master) WHERE rn = 1
), u AS (
  UNPIVOT (SELECT gender, marital_status, occupation_type, kyc_status, own_rent_flag, state FROM c)
  ON gender, marital_status, occupation_type, kyc_status, own_rent_flag, state
  INTO NAME column_name VALUE value
)
SELECT column_name, value, count(*) AS customers FROM u WHERE value IS NOT NULL GROUP BY 1, 2
