-- Current customers: the latest delivered record per customer_id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY load_date DESC) AS rn FROM customer_master
) WHERE rn = 1
