, days AS (SELECT DISTINCT txn_date FROM silver
), counted AS (
  SELECT d.txn_date, count(DISTINCT s.user_id) FILTER (WHERE s.txn_date = d.txn_date) AS users_1d,
         count(DISTINCT s.user_id) FILTER (WHERE s.txn_date > d.txn_date - 7) AS users_7d, count(DISTINCT s.user_id) AS users_28d
  FROM days d JOIN silver s ON s.txn_date <= d.txn_date AND s.txn_date > d.txn_date - 28 GROUP BY 1
)
SELECT *, CAST((users_1d * 2000 + users_28d) // (2 * users_28d) AS DOUBLE) / 10 AS stickiness_pct FROM counted
