, d AS (SELECT merchant_name, txn_date, sum(amount_usd_dec) AS day_spend FROM silver GROUP BY 1, 2)
SELECT merchant_name, txn_date, CAST(round(day_spend, 2) AS DOUBLE) AS daily_amount_usd,
       CAST(round(sum(day_spend) OVER (PARTITION BY merchant_name ORDER BY txn_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS running_amount_usd
FROM d
