, b AS (SELECT landing_file AS _source_file, count(*) AS n FROM txn_landing GROUP BY 1),
s AS (SELECT _source_file, count(*) AS n FROM silver GROUP BY 1),
q AS (SELECT _source_file, count(*) AS n FROM quarantine GROUP BY 1)
SELECT b._source_file, b.n AS bronze_rows, coalesce(s.n, 0) AS silver_rows, coalesce(q.n, 0) AS quarantine_rows,
       greatest(b.n - coalesce(s.n, 0) - coalesce(q.n, 0), 0) AS removed
FROM b LEFT JOIN s USING (_source_file) LEFT JOIN q USING (_source_file)
