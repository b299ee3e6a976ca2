, b AS (SELECT regexp_extract(landing_file, '(?:^|/|=)(batch_[0-9]+)/', 1) AS landing_batch, count(*) AS n FROM txn_landing GROUP BY 1),
s AS (SELECT regexp_extract(_source_file, '(?:^|/|=)(batch_[0-9]+)/', 1) AS landing_batch, count(*) AS n FROM silver GROUP BY 1),
q AS (SELECT regexp_extract(_source_file, '(?:^|/|=)(batch_[0-9]+)/', 1) AS landing_batch, count(*) AS n FROM quarantine GROUP BY 1)
SELECT b.landing_batch, b.n AS bronze_rows, coalesce(s.n, 0) AS silver_rows, coalesce(q.n, 0) AS quarantine_rows,
       CAST((coalesce(s.n, 0) * 20000 + b.n) // (2 * b.n) AS DOUBLE) / 100 AS pass_rate_pct
FROM b LEFT JOIN s USING (landing_batch) LEFT JOIN q USING (landing_batch)
