SELECT transaction_id, user_id, merchant_name, merchant_category, amount, currency, card_type, country, is_online,
       status, _ingest_timestamp, _source_file, txn_timestamp, txn_date, txn_hour, CAST(amount_usd_dec AS DOUBLE) AS amount_usd,
       _silver_timestamp
FROM cleaned
