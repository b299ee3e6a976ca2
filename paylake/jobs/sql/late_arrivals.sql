-- standalone
WITH t AS (
  SELECT landing_batch, transaction_id,
         DATE '2024-01-01' + CAST(regexp_extract(landing_batch, 'batch_([0-9]+)', 1) AS INTEGER) AS batch_date,
         CAST(CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS DATE) AS event_date
  FROM txn_landing
)
SELECT landing_batch, CAST(batch_date - event_date AS INTEGER) AS days_late, count(*) AS rows,
       count(DISTINCT transaction_id) AS distinct_ids
FROM t WHERE batch_date - event_date > 0
GROUP BY 1, 2
