, c AS (SELECT (SELECT count(*) FROM txn_landing) AS b, (SELECT count(*) FROM silver) AS s, (SELECT count(*) FROM quarantine) AS q)
SELECT b AS bronze_rows, s AS silver_rows, q AS quarantine_rows, greatest(b - s - q, 0) AS duplicates_removed,
       CASE WHEN b > 0 THEN CAST((s * 2000 + b) // (2 * b) AS DOUBLE) / 10 END AS pass_rate_pct
FROM c
