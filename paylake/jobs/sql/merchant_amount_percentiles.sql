SELECT merchant_name, count(*) AS txn_count, quantile_cont(amount_usd, 0.5) AS p50_usd,
       quantile_cont(amount_usd, 0.95) AS p95_usd
FROM silver GROUP BY 1
