, c AS (SELECT txn_date, merchant_category, sum(amount_usd_dec) AS spend FROM silver GROUP BY 1, 2),
d AS (SELECT txn_date, sum(spend) AS day_spend FROM c GROUP BY 1)
SELECT c.txn_date, c.merchant_category, CAST(round(c.spend, 2) AS DOUBLE) AS cat_spend,
       CASE WHEN d.day_spend <> 0 THEN
         CAST((CAST(c.spend * 10000000000 AS HUGEINT) * 20000 // CAST(d.day_spend * 10000000000 AS HUGEINT) + 1) // 2 AS DOUBLE) / 100
       END AS share_pct
FROM c JOIN d USING (txn_date)
