, active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', txn_date) AS DATE) AS week FROM silver
), started AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY 1
), sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM started GROUP BY 1
)
SELECT s.cohort_week, CAST((a.week - s.cohort_week) / 7 AS INTEGER) AS weeks_since, any_value(z.cohort_users) AS cohort_users,
       count(*) AS active_users, CAST(round(CAST(100 * count(*) AS DECIMAL(38,10)) / any_value(z.cohort_users), 1) AS DOUBLE) AS retention_pct
FROM active a JOIN started s ON a.user_id = s.user_id JOIN sizes z ON z.cohort_week = s.cohort_week GROUP BY 1, 2
