SELECT regexp_extract(_source_file, '(?:^|/|=)(batch_[0-9]+)/', 1) AS landing_batch, _quarantine_reason, count(*) AS rows
FROM quarantine GROUP BY 1, 2
