SELECT merchant_name, CAST(date_trunc('week', txn_date) AS DATE) AS week_start, count(*) AS txn_count,
       count(*) FILTER (WHERE status = 'completed') AS completed_count,
       CAST(round(sum(amount_usd_dec), 2) AS DOUBLE) AS total_amount_usd, count(DISTINCT user_id) AS unique_users
FROM silver GROUP BY 1, 2
