, d AS (
  SELECT txn_date, round(coalesce(sum(amount_usd_dec) FILTER (WHERE status = 'completed'), 0), 2) AS rev, count(*) AS n,
         (count(*) FILTER (WHERE status = 'failed') * 20000 + count(*)) // (2 * count(*)) AS failed_bp
  FROM silver WHERE txn_date IS NOT NULL GROUP BY 1
)
SELECT CAST(round(coalesce(sum(rev), 0), 2) AS DOUBLE) AS total_revenue_usd, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_transactions,
       CASE WHEN count(*) > 0 THEN CAST((sum(failed_bp) * 2 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS avg_failed_rate_pct
FROM d
