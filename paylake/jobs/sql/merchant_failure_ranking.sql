, m AS (
  SELECT merchant_name, count(*) AS txn_count, count(*) FILTER (WHERE status = 'failed') AS failed_count
  FROM silver GROUP BY 1 HAVING count(*) >= 50
)
SELECT merchant_name, txn_count, failed_count,
       CAST((failed_count * 20000 + txn_count) // (2 * txn_count) AS DOUBLE) / 100 AS failed_pct,
       CAST(1 + (SELECT count(*) FROM m m2 WHERE m2.failed_count * m.txn_count > m.failed_count * m2.txn_count) AS INTEGER) AS rank
FROM m
