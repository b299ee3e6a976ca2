SELECT transaction_id, merchant_name, amount_usd, status, txn_date FROM silver ORDER BY transaction_id LIMIT 10
