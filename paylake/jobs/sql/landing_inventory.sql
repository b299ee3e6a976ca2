-- standalone
SELECT landing_batch, count(*) AS csv_files, CAST(sum(length) AS BIGINT) AS csv_bytes
FROM landing_files WHERE file_name LIKE '%.csv' GROUP BY landing_batch
