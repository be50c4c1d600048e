-- Top ten states and top eight occupation types by current customers.
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY load_date DESC) AS rn
                 FROM customer_master) WHERE rn = 1
), u AS (
  SELECT 'state' AS dimension, upper(trim(state)) AS value FROM c
  UNION ALL SELECT 'occupation_type', upper(trim(occupation_type)) FROM c
), g AS (
  SELECT dimension, value, count(*) AS customers FROM u WHERE value IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY dimension ORDER BY customers DESC, value) AS INT) AS rank FROM g
)
SELECT dimension, rank, value, customers FROM r
WHERE (dimension = 'state' AND rank <= 10) OR (dimension = 'occupation_type' AND rank <= 8)
