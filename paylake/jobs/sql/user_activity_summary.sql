SELECT user_id, count(*) AS txn_count, CAST(round(sum(amount_usd_dec), 2) AS DOUBLE) AS total_amount_usd,
       min(txn_timestamp) AS first_txn_at, max(txn_timestamp) AS last_txn_at,
       count(DISTINCT txn_date) AS active_days, count(DISTINCT merchant_name) AS distinct_merchants
FROM silver GROUP BY 1
