SELECT user_id, txn_date, count(*) AS txn_count, CAST(round(sum(amount_usd_dec), 2) AS DOUBLE) AS total_amount_usd,
       CAST(round(coalesce(sum(amount_usd_dec) FILTER (WHERE status = 'completed'), 0), 2) AS DOUBLE) AS completed_amount_usd
FROM silver GROUP BY 1, 2
