SELECT card_type, status, count(*) AS txn_count, CAST(round(sum(amount_usd_dec), 2) AS DOUBLE) AS total_amount_usd
FROM silver GROUP BY 1, 2
