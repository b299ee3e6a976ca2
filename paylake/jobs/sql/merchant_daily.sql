SELECT merchant_name, merchant_category, txn_date,
       count(*) AS total_txn_count,
       count(*) FILTER (WHERE status = 'completed') AS completed_count,
       CAST(round(sum(amount_usd_dec), 2) AS DOUBLE) AS total_amount_usd,
       CAST((CAST(sum(amount_usd_dec) * 10000000000 AS HUGEINT) * 200 // (count(*) * 10000000000) + 1) // 2 AS DOUBLE) / 100 AS avg_amount_usd,
       CAST(round(max(amount_usd_dec), 2) AS DOUBLE) AS max_amount_usd,
       count(DISTINCT user_id) AS unique_users,
       CAST((count(*) FILTER (WHERE is_online) * 2000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS online_pct,
       CAST((count(*) FILTER (WHERE status = 'failed') * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS failed_pct,
       TIMESTAMP '2000-01-01 00:00:00' AS _gold_updated_at
FROM silver
WHERE txn_date IS NOT NULL
GROUP BY merchant_name, merchant_category, txn_date
