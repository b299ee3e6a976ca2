, j AS (
  SELECT s.merchant_name, CAST(date_trunc('week', s.txn_date) AS DATE) AS week_start,
         NOT coalesce(s.merchant_category = m.merchant_category, FALSE) AS drifted
  FROM silver s JOIN merchants m ON s.merchant_name = m.merchant_name
)
SELECT merchant_name, week_start, count(*) AS rows, count(*) FILTER (WHERE drifted) AS drifted_rows,
       CAST((count(*) FILTER (WHERE drifted) * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS drift_pct
FROM j GROUP BY 1, 2
