SELECT txn_date, country, count(*) AS txn_count,
       CAST(round(coalesce(sum(amount_usd_dec) FILTER (WHERE status = 'completed'), 0), 2) AS DOUBLE) AS revenue_usd,
       count(DISTINCT user_id) AS unique_users
FROM silver GROUP BY 1, 2
