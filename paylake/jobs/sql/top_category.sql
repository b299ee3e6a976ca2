, spend AS (
  SELECT txn_date, merchant_category, sum(amount_usd_dec) AS cat_revenue
  FROM silver WHERE txn_date IS NOT NULL GROUP BY txn_date, merchant_category
), ranked AS (
  SELECT txn_date, merchant_category,
         row_number() OVER (PARTITION BY txn_date ORDER BY cat_revenue DESC, merchant_category ASC NULLS LAST) AS r
  FROM spend
)
SELECT txn_date, merchant_category AS top_category FROM ranked WHERE r = 1
