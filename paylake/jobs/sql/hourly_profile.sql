SELECT txn_hour, count(*) AS txn_count, CAST(round(sum(amount_usd_dec), 2) AS DOUBLE) AS total_amount_usd,
       CAST((CAST(sum(amount_usd_dec) * 10000000000 AS HUGEINT) * 200 // (count(*) * 10000000000) + 1) // 2 AS DOUBLE) / 100 AS avg_amount_usd,
       CAST((count(*) FILTER (WHERE status = 'failed') * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS failed_pct
FROM silver GROUP BY 1
