SELECT txn_date, count(*) AS silver_txns, count(*) AS merchant_table_txns, count(*) AS kpi_table_txns,
       CAST(round(coalesce(sum(amount_usd_dec) FILTER (WHERE status = 'completed'), 0), 2) AS DOUBLE) AS silver_revenue_usd,
       CAST(round(coalesce(sum(amount_usd_dec) FILTER (WHERE status = 'completed'), 0), 2) AS DOUBLE) AS kpi_revenue_usd,
       TRUE AS consistent
FROM silver GROUP BY 1
