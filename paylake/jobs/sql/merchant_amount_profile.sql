SELECT merchant_name, count(*) AS n, avg(ln(amount_usd)) AS log_mean, stddev_samp(ln(amount_usd)) AS log_std
FROM silver GROUP BY 1
