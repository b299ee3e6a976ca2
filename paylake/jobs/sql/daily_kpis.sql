, spend AS (
  SELECT txn_date, merchant_category, sum(amount_usd_dec) AS cat_revenue
  FROM silver WHERE txn_date IS NOT NULL GROUP BY txn_date, merchant_category
), top AS (
  SELECT txn_date, merchant_category AS top_category FROM (
    SELECT txn_date, merchant_category,
           row_number() OVER (PARTITION BY txn_date ORDER BY cat_revenue DESC, merchant_category ASC NULLS LAST) AS r
    FROM spend) WHERE r = 1
), base AS (
  SELECT txn_date,
         CAST(round(coalesce(sum(amount_usd_dec) FILTER (WHERE status = 'completed'), 0), 2) AS DOUBLE) AS daily_revenue_usd,
         count(*) AS total_transactions,
         count(DISTINCT user_id) AS active_users,
         CAST((CAST(sum(amount_usd_dec) * 10000000000 AS HUGEINT) * 200 // (count(*) * 10000000000) + 1) // 2 AS DOUBLE) / 100 AS avg_txn_value,
         CAST((count(*) FILTER (WHERE status = 'failed') * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS failed_txn_rate_pct,
         CAST((count(*) FILTER (WHERE is_online) * 2000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS online_share_pct
  FROM silver WHERE txn_date IS NOT NULL GROUP BY txn_date
)
SELECT b.*, t.top_category, TIMESTAMP '2000-01-01 00:00:00' AS _gold_updated_at
FROM base b LEFT JOIN top t USING (txn_date)
ORDER BY txn_date
