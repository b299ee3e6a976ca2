, pu AS (SELECT merchant_name, user_id, count(*) AS n FROM silver GROUP BY 1, 2)
SELECT merchant_name, count(*) AS unique_users, count(*) FILTER (WHERE n >= 2) AS repeat_users,
       CAST((count(*) FILTER (WHERE n >= 2) * 2000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS repeat_pct
FROM pu GROUP BY 1
