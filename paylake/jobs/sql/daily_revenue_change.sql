, d AS (
  SELECT txn_date, round(coalesce(sum(amount_usd_dec) FILTER (WHERE status = 'completed'), 0), 2) AS rev
  FROM silver WHERE txn_date IS NOT NULL GROUP BY 1
)
SELECT c.txn_date, CAST(c.rev AS DOUBLE) AS daily_revenue_usd, CAST(p.rev AS DOUBLE) AS prev_revenue_usd,
       CASE WHEN p.rev IS NOT NULL AND p.rev <> 0 THEN
         sign(c.rev - p.rev) * CAST((CAST(abs(c.rev - p.rev) * 100 AS HUGEINT) * 20000 // CAST(abs(p.rev) * 100 AS HUGEINT) + 1) // 2 AS DOUBLE) / 100
       END AS change_pct
FROM d c LEFT JOIN d p ON p.txn_date = c.txn_date - 1
