, s AS (SELECT merchant_category, merchant_name, sum(amount_usd_dec) AS spend FROM silver GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY merchant_category ORDER BY spend DESC, merchant_name ASC NULLS LAST) AS position FROM s)
SELECT merchant_category, CAST(position AS INTEGER) AS position, merchant_name, CAST(round(spend, 2) AS DOUBLE) AS total_amount_usd
FROM r WHERE position <= 3
