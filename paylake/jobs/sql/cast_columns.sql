SELECT t.transaction_id, t.landing_file, t.amount AS amount_text, CAST(t.amount_dec AS DOUBLE) AS amount,
       t.is_online AS is_online_text, t.online_flag AS is_online, t."timestamp" AS timestamp_text, t.ts AS txn_timestamp
FROM typed t
