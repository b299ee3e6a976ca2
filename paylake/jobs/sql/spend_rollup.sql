SELECT 'merchant' AS level, merchant_category, merchant_name, count(*) AS txn_count,
       CAST(round(sum(amount_usd_dec), 2) AS DOUBLE) AS total_amount_usd FROM silver GROUP BY 2, 3
UNION ALL
SELECT 'category', merchant_category, NULL, count(*), CAST(round(sum(amount_usd_dec), 2) AS DOUBLE) FROM silver GROUP BY 2
UNION ALL
SELECT 'total', NULL, NULL, count(*), CAST(round(sum(amount_usd_dec), 2) AS DOUBLE) FROM silver
