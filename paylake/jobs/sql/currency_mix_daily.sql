SELECT txn_date, currency, count(*) AS txn_count, CAST(round(sum(amount_dec), 2) AS DOUBLE) AS amount_native,
       CAST(round(sum(amount_usd_dec), 2) AS DOUBLE) AS amount_usd
FROM silver GROUP BY 1, 2
