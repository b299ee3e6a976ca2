-- standalone
SELECT transaction_id, user_id, landing_file, trim(merchant_name, ' ') AS merchant_name,
       lower(trim(merchant_category, ' ')) AS merchant_category, lower(trim(status, ' ')) AS status,
       upper(trim(country, ' ')) AS country, currency, card_type
FROM txn_landing
