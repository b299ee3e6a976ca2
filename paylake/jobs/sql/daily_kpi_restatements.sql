, batches AS (SELECT landing_batch AS batch, row_number() OVER (ORDER BY landing_batch) AS n FROM (SELECT DISTINCT landing_batch FROM txn_landing)
), states AS (
  SELECT b.n, b.batch, v.* FROM verdicts v JOIN batches b ON split_part(v._source_file, '/', 2) <= b.batch
  WHERE v._dq_passed
  QUALIFY row_number() OVER (
    PARTITION BY b.batch, v.transaction_id
    ORDER BY v._source_file DESC, v.user_id DESC NULLS LAST, v.merchant_name DESC NULLS LAST, v.merchant_category DESC NULLS LAST,
             v.amount DESC NULLS LAST, v.currency DESC NULLS LAST, v.card_type DESC NULLS LAST, v.country DESC NULLS LAST,
             v.is_online DESC NULLS LAST, v.status DESC NULLS LAST, v.txn_timestamp DESC NULLS LAST) = 1
), days AS (
  SELECT d.txn_date, b.n, b.batch FROM (SELECT txn_date, min(n) AS since FROM states GROUP BY 1) d JOIN batches b ON b.n >= d.since
), measured AS (
  SELECT d.txn_date, d.n, d.batch,
         CAST(round(coalesce(sum(s.amount_usd_dec) FILTER (WHERE s.status = 'completed'), 0), 2) AS DOUBLE) AS daily_revenue_usd,
         count(s.transaction_id) AS total_transactions, count(DISTINCT s.user_id) AS active_users,
         CAST((CAST(sum(s.amount_usd_dec) * 10000000000 AS HUGEINT) * 200 // (nullif(count(s.transaction_id), 0) * 10000000000) + 1) // 2 AS DOUBLE) / 100
           AS avg_txn_value,
         CAST((count(*) FILTER (WHERE s.status = 'failed') * 20000 + count(*)) // (2 * nullif(count(s.transaction_id), 0)) AS DOUBLE) / 100
           AS failed_txn_rate_pct,
         CAST((count(*) FILTER (WHERE s.is_online) * 2000 + count(*)) // (2 * nullif(count(s.transaction_id), 0)) AS DOUBLE) / 10
           AS online_share_pct
  FROM days d LEFT JOIN states s ON s.n = d.n AND s.txn_date = d.txn_date GROUP BY 1, 2, 3
), restated AS (
  SELECT * FROM measured
  QUALIFY row(daily_revenue_usd, total_transactions, active_users, avg_txn_value, failed_txn_rate_pct, online_share_pct) IS DISTINCT FROM
    lag(row(daily_revenue_usd, total_transactions, active_users, avg_txn_value, failed_txn_rate_pct, online_share_pct))
      OVER (PARTITION BY txn_date ORDER BY n)
)
SELECT txn_date, batch AS as_of_batch, CAST(row_number() OVER (PARTITION BY txn_date ORDER BY n) AS INTEGER) AS revision,
       daily_revenue_usd, total_transactions, active_users, avg_txn_value, failed_txn_rate_pct, online_share_pct
FROM restated
