SELECT transaction_id, user_id, merchant_name, merchant_category, amount, currency, card_type, country,
       is_online, status, _ingest_timestamp, _source_file, txn_timestamp, txn_date, txn_hour, amount_usd,
       _silver_timestamp, dq_valid_amount, dq_valid_amount_ceiling, dq_no_null_txn_id, dq_no_null_user,
       dq_valid_status, dq_valid_timestamp, dq_valid_currency, _dq_passed
FROM survivors
