, d AS (
  SELECT txn_date, round(coalesce(sum(amount_usd_dec) FILTER (WHERE status = 'completed'), 0), 2) AS rev
  FROM silver WHERE txn_date IS NOT NULL GROUP BY 1
)
SELECT c.txn_date, CAST(round(sum(p.rev), 2) AS DOUBLE) AS revenue_7d, CAST(count(*) AS INTEGER) AS days_present
FROM d c JOIN d p ON p.txn_date BETWEEN c.txn_date - 6 AND c.txn_date
GROUP BY c.txn_date
