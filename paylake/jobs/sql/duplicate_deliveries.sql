-- standalone
SELECT transaction_id, count(*) AS deliveries, count(DISTINCT landing_file) AS files,
       count(DISTINCT (amount, card_type, country, currency, is_online, merchant_category, merchant_name, status,
                       "timestamp", transaction_id, user_id)) AS versions,
       min(landing_file) AS first_file, max(landing_file) AS last_file
FROM txn_landing WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1
