-- standalone
WITH v AS (
  SELECT merchant_name, count(*) AS rows FROM txn_landing WHERE merchant_name IS NOT NULL GROUP BY 1
), d AS (
  SELECT merchant_name AS directory_name,
         lower(upper(regexp_replace(merchant_name, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g'))) AS k
  FROM merchants
)
SELECT v.merchant_name, v.rows, d.directory_name
FROM v LEFT JOIN d
  ON lower(upper(regexp_replace(v.merchant_name, '^[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+|[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]+$', '', 'g'))) = d.k
