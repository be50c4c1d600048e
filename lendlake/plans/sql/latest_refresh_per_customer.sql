-- Most recent bureau refresh per customer across agencies.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
      ORDER BY bureau_pull_date DESC NULLS FIRST, refresh_cycle DESC, bureau_agency ASC, load_date DESC) AS rn
  FROM bureau_refresh
) WHERE rn = 1
