, holders AS (
  SELECT user_id, max(txn_timestamp) AS last_txn_at, count(*) AS txn_count, CAST(round(sum(amount_usd_dec), 2) AS DOUBLE) AS total_amount_usd
  FROM silver WHERE status = 'completed' GROUP BY 1
)
SELECT user_id, last_txn_at, txn_count, total_amount_usd,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_txn_at) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY txn_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_amount_usd) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM holders
