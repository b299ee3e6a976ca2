-- standalone
SELECT landing_file AS _source_file, regexp_extract(landing_file, '(?:^|/|=)(batch_[0-9]+)/', 1) AS landing_batch,
       count(*) AS rows, CAST(1 AS BIGINT) AS ingest_times
FROM txn_landing GROUP BY landing_file
