, batches AS (SELECT landing_batch AS batch, row_number() OVER (ORDER BY landing_batch) AS n FROM (SELECT DISTINCT landing_batch FROM txn_landing)
), states AS (
  SELECT b.n, b.batch, v.* FROM verdicts v JOIN batches b ON split_part(v._source_file, '/', 2) <= b.batch
  WHERE v._dq_passed
  QUALIFY row_number() OVER (
    PARTITION BY b.batch, v.transaction_id
    ORDER BY v._source_file DESC, v.user_id DESC NULLS LAST, v.merchant_name DESC NULLS LAST, v.merchant_category DESC NULLS LAST,
             v.amount DESC NULLS LAST, v.currency DESC NULLS LAST, v.card_type DESC NULLS LAST, v.country DESC NULLS LAST,
             v.is_online DESC NULLS LAST, v.status DESC NULLS LAST, v.txn_timestamp DESC NULLS LAST) = 1
), valued AS (
  SELECT n, batch, transaction_id, row(user_id, merchant_name, merchant_category, amount, amount_usd, currency, card_type, country,
         is_online, status, txn_timestamp) AS now, user_id, merchant_name, merchant_category, amount, amount_usd, currency, card_type,
         country, is_online, status, txn_timestamp
  FROM states
), opened AS (
  SELECT * FROM valued
  QUALIFY now IS DISTINCT FROM lag(now) OVER (PARTITION BY transaction_id ORDER BY n)
)
SELECT transaction_id, CAST(row_number() OVER w AS INTEGER) AS version, batch AS valid_from_batch, lead(batch) OVER w AS valid_to_batch,
       user_id, merchant_name, merchant_category, amount, amount_usd, currency, card_type, country, is_online, status, txn_timestamp
FROM opened WINDOW w AS (PARTITION BY transaction_id ORDER BY n)
