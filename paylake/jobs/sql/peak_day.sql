, d AS (
  SELECT txn_date, round(coalesce(sum(amount_usd_dec) FILTER (WHERE status = 'completed'), 0), 2) AS rev
  FROM silver WHERE txn_date IS NOT NULL GROUP BY 1
)
SELECT txn_date, CAST(rev AS DOUBLE) AS daily_revenue_usd FROM d ORDER BY rev DESC, txn_date LIMIT 1
