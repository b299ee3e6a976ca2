SELECT txn_date, merchant_category, CAST(sum(amount_usd_dec) AS DOUBLE) AS cat_revenue
FROM silver
WHERE txn_date IS NOT NULL
GROUP BY txn_date, merchant_category
