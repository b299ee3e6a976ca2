, pairs AS (SELECT merchant_name, merchant_category, count(*) AS rows FROM silver GROUP BY 1, 2),
j AS (
  SELECT p.*, m.merchant_name AS dir_name, m.merchant_category AS directory_category
  FROM pairs p LEFT JOIN merchants m ON p.merchant_name = m.merchant_name
)
SELECT merchant_name, merchant_category,
       CASE WHEN dir_name IS NULL THEN 'unknown_merchant' WHEN merchant_category IS NULL THEN 'missing_category'
            ELSE 'category_mismatch' END AS issue,
       directory_category, rows
FROM j WHERE dir_name IS NULL OR merchant_category IS NULL OR merchant_category <> directory_category
