SELECT transaction_id, landing_file, ts AS txn_timestamp, CAST(ts AS DATE) AS txn_date, CAST(hour(ts) AS INTEGER) AS txn_hour
FROM typed
