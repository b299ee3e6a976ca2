-- standalone
WITH src AS (
  SELECT amount, card_type, country, currency, is_online, merchant_category, merchant_name, status, "timestamp",
         transaction_id, user_id, landing_batch, landing_file
  FROM txn_landing
)
SELECT column_name, count(*) FILTER (WHERE v IS NULL) AS null_rows, count(*) FILTER (WHERE v = '') AS empty_rows,
       count(*) FILTER (WHERE v <> '' AND regexp_matches(v, '^[ \t]|[ \t]$')) AS padded_rows, count(*) AS rows
FROM src UNPIVOT INCLUDE NULLS (v FOR column_name IN (amount, card_type, country, currency, is_online,
     merchant_category, merchant_name, status, "timestamp", transaction_id, user_id, landing_batch, landing_file))
GROUP BY column_name
