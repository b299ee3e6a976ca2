, counted AS (
  SELECT a.user_id, a.transaction_id, a.txn_timestamp AS moment, count(*) AS hour_count
  FROM silver a JOIN silver b ON a.user_id = b.user_id
   AND b.txn_timestamp > a.txn_timestamp - INTERVAL 60 MINUTE AND b.txn_timestamp <= a.txn_timestamp
  GROUP BY 1, 2, 3
), peaks AS (SELECT *, max(hour_count) OVER (PARTITION BY user_id) AS peak FROM counted WHERE hour_count > 2
)
SELECT user_id, max(peak) AS peak_count, min(moment) FILTER (WHERE hour_count = peak) AS peak_at, min(moment) AS first_alert_at,
       count(*) AS alert_txns
FROM peaks GROUP BY 1
