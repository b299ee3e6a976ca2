SELECT CAST(isodow(txn_date) AS INTEGER) AS weekday, txn_hour, count(*) AS txn_count,
       CAST(round(sum(amount_usd_dec), 2) AS DOUBLE) AS total_amount_usd,
       CAST((count(*) FILTER (WHERE status = 'failed') * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS failed_pct
FROM silver GROUP BY 1, 2
