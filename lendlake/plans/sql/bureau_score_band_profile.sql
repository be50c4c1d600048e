-- Customers per bureau score band of the latest CIBIL pull, share and average utilisation.
WITH b AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
        ORDER BY bureau_pull_date DESC, load_date DESC, bureau_score DESC NULLS LAST) AS rn
    FROM bureau_cibil WHERE upper(trim(bureau_agency)) = 'CIBIL'
  ) WHERE rn = 1
), g AS (
  SELECT CASE WHEN bureau_score > 0 AND bureau_score <= 599 THEN '<600'
              WHEN bureau_score > 599 AND bureau_score <= 649 THEN '600-649'
              WHEN bureau_score > 649 AND bureau_score <= 699 THEN '650-699'
              WHEN bureau_score > 699 AND bureau_score <= 749 THEN '700-749'
              WHEN bureau_score > 749 AND bureau_score <= 900 THEN '750+' END AS band,
         credit_utilisation_pct
  FROM b
)
SELECT band, count(*) AS customers,
  round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS share_pct,
  CAST(round(avg(credit_utilisation_pct), 2) AS DOUBLE) AS avg_utilisation_pct
FROM g WHERE band IS NOT NULL GROUP BY band ORDER BY band
