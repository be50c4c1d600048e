-- Thirty-bin equal-width histogram of annual income in lakh over current customers.
WITH c AS (
  SELECT CAST(annual_income AS DOUBLE) / 100000.0 AS x FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY load_date DESC) AS rn FROM customer_master
  ) WHERE rn = 1 AND annual_income IS NOT NULL
), s AS (SELECT min(x) AS lo, max(x) AS hi FROM c),
b AS (
  SELECT CASE WHEN s.hi = s.lo THEN 0 WHEN x = s.hi THEN 29
              ELSE least(29, CAST(floor((x - s.lo) / ((s.hi - s.lo) / 30)) AS INT)) END AS bin
  FROM c, s
), g AS (SELECT bin, count(*) AS customers FROM b GROUP BY bin)
SELECT CAST(r.bin AS INT) AS bin, s.lo + r.bin * ((s.hi - s.lo) / 30) AS bin_start,
  s.lo + (r.bin + 1) * ((s.hi - s.lo) / 30) AS bin_end, coalesce(g.customers, 0) AS customers
FROM (SELECT range AS bin FROM range(30)) r CROSS JOIN s LEFT JOIN g ON g.bin = r.bin
WHERE s.lo IS NOT NULL
