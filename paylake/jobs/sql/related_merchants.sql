, visits AS (SELECT DISTINCT merchant_name, user_id FROM silver WHERE merchant_name IS NOT NULL
), sizes AS (SELECT merchant_name, count(*) AS holders FROM visits GROUP BY 1
), shared AS (
  SELECT a.merchant_name, b.merchant_name AS related_merchant, count(*) AS shared_users
  FROM visits a JOIN visits b ON a.user_id = b.user_id AND a.merchant_name <> b.merchant_name GROUP BY 1, 2
), scored AS (
  SELECT s.*, s.shared_users / (a.holders + b.holders - s.shared_users) AS similarity
  FROM shared s JOIN sizes a ON a.merchant_name = s.merchant_name JOIN sizes b ON b.merchant_name = s.related_merchant
)
SELECT merchant_name, related_merchant,
       CAST(row_number() OVER (PARTITION BY merchant_name ORDER BY similarity DESC, related_merchant) AS INTEGER) AS position,
       shared_users, similarity
FROM scored QUALIFY position <= 5
