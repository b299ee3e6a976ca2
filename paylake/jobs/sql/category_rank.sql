, spend AS (
  SELECT txn_date, merchant_category, sum(amount_usd_dec) AS cat_revenue
  FROM silver WHERE txn_date IS NOT NULL GROUP BY txn_date, merchant_category
)
SELECT txn_date, merchant_category, CAST(cat_revenue AS DOUBLE) AS cat_revenue,
       CAST(rank() OVER (PARTITION BY txn_date ORDER BY cat_revenue DESC) AS INTEGER) AS rank
FROM spend
