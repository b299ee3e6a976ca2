, p AS (
  SELECT merchant_name, count(*) AS n, avg(ln(amount_usd)) AS log_mean, stddev_samp(ln(amount_usd)) AS log_std
  FROM silver GROUP BY 1
), z AS (
  SELECT s.transaction_id, s.merchant_name, s.amount_usd, (ln(s.amount_usd) - p.log_mean) / p.log_std AS z_score
  FROM silver s JOIN p ON s.merchant_name = p.merchant_name
  WHERE p.n >= 30 AND p.log_std > 0
)
SELECT transaction_id, merchant_name, amount_usd, z_score FROM z WHERE z_score > 3
