, md AS (
  SELECT merchant_name, merchant_category, txn_date, count(*) AS n, round(sum(amount_usd_dec), 2) AS total
  FROM silver WHERE txn_date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT merchant_name, CAST(round(sum(total), 2) AS DOUBLE) AS total_usd, CAST(sum(n) AS BIGINT) AS total_txns
FROM md GROUP BY 1
