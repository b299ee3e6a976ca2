-- standalone
WITH listed AS (SELECT path, length FROM landing_files WHERE file_name LIKE '%.csv'),
r AS (SELECT landing_file AS path, count(*) AS n FROM txn_landing GROUP BY 1)
SELECT coalesce(l.path, r.path) AS path, l.path IS NOT NULL AS listed, l.length, coalesce(r.n, 0) AS rows,
       CASE WHEN l.path IS NULL THEN 'missing_listing' WHEN coalesce(r.n, 0) = 0 THEN 'empty' ELSE 'ok' END AS status
FROM listed l FULL OUTER JOIN r ON l.path = r.path
