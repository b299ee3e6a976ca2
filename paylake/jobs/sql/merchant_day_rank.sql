, md AS (
  SELECT merchant_name, merchant_category, txn_date, CAST(round(sum(amount_usd_dec), 2) AS DOUBLE) AS total_amount_usd
  FROM silver WHERE txn_date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT merchant_name, merchant_category, txn_date, total_amount_usd,
       CAST(rank() OVER (PARTITION BY txn_date ORDER BY total_amount_usd DESC) AS INTEGER) AS rank
FROM md
