-- standalone
WITH src AS (SELECT card_type, country, currency, is_online, status, merchant_category FROM txn_landing)
SELECT column_name, value, count(*) AS rows
FROM src UNPIVOT INCLUDE NULLS (value FOR column_name IN (card_type, country, currency, is_online, status, merchant_category))
GROUP BY column_name, value
