, c AS (SELECT (SELECT count(*) FROM silver) AS good_count, (SELECT count(*) FROM quarantine) AS bad_count)
SELECT good_count, bad_count,
       CASE WHEN good_count + bad_count > 0 THEN CAST((good_count * 2000 + good_count + bad_count) // (2 * (good_count + bad_count)) AS DOUBLE) / 10 END AS good_pct,
       CASE WHEN good_count + bad_count > 0 THEN CAST((bad_count * 2000 + good_count + bad_count) // (2 * (good_count + bad_count)) AS DOUBLE) / 10 END AS bad_pct
FROM c
