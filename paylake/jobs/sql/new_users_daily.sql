, firsts AS (SELECT user_id, min(txn_date) AS first_date FROM silver GROUP BY 1),
pairs AS (SELECT DISTINCT user_id, txn_date FROM silver)
SELECT p.txn_date, count(*) AS active_users, count(*) FILTER (WHERE f.first_date = p.txn_date) AS new_users,
       count(*) - count(*) FILTER (WHERE f.first_date = p.txn_date) AS returning_users
FROM pairs p JOIN firsts f USING (user_id) GROUP BY p.txn_date
