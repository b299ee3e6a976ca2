SELECT txn_date, CASE WHEN is_online THEN 'online' ELSE 'offline' END AS channel, count(*) AS txn_count,
       CAST(round(sum(amount_usd_dec), 2) AS DOUBLE) AS total_amount_usd, count(DISTINCT user_id) AS unique_users
FROM silver GROUP BY 1, 2
