, md AS (
  SELECT merchant_name, merchant_category, txn_date, count(*) AS n, round(sum(amount_usd_dec), 2) AS total
  FROM silver WHERE txn_date IS NOT NULL GROUP BY 1, 2, 3
), t AS (
  SELECT merchant_name, round(sum(total), 2) AS total_usd, CAST(sum(n) AS BIGINT) AS total_txns FROM md GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total_usd DESC, merchant_name ASC NULLS LAST) AS INTEGER) AS rank,
       merchant_name, CAST(total_usd AS DOUBLE) AS total_usd, total_txns
FROM t ORDER BY total_usd DESC, merchant_name ASC NULLS LAST LIMIT 10
