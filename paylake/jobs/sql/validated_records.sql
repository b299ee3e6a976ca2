-- Reference SQL (DuckDB) for the validated records: every landed record parsed,
-- converted, standardised and flagged, then deduplicated by transaction id.
-- Defines the relations flagged, verdicts, survivors, silver and quarantine
-- (silver and survivors also carry the exact amounts amount_usd_dec and
-- amount_dec); a report's reference SQL appends its final SELECT.
WITH landed AS (
  SELECT * FROM txn_landing
), rates AS (
  SELECT currency AS code, CAST(usd_per_unit AS DECIMAL(9,4)) AS rate FROM fx_rates
), typed AS (
  SELECT
    l.*,
    CASE WHEN regexp_full_match(l.amount, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
         THEN CAST(regexp_replace(l.amount, '^\s+|\s+$', '', 'g') AS DECIMAL(28,10)) END AS amount_dec,
    CASE WHEN lower(regexp_replace(l.is_online, '^\s+|\s+$', '', 'g')) IN ('t','true','y','yes','1') THEN TRUE
         WHEN lower(regexp_replace(l.is_online, '^\s+|\s+$', '', 'g')) IN ('f','false','n','no','0') THEN FALSE
    END AS online_flag,
    CASE WHEN regexp_full_match(l."timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(l."timestamp", '%Y-%m-%d %H:%M:%S') END AS ts
  FROM landed l
), cleaned AS (
  SELECT
    t.transaction_id,
    t.user_id,
    trim(t.merchant_name, ' ') AS merchant_name,
    lower(trim(t.merchant_category, ' ')) AS merchant_category,
    CAST(t.amount_dec AS DOUBLE) AS amount,
    t.currency,
    t.card_type,
    upper(trim(t.country, ' ')) AS country,
    t.online_flag AS is_online,
    lower(trim(t.status, ' ')) AS status,
    TIMESTAMP '2000-01-01 00:00:00' AS _ingest_timestamp,
    t.landing_file AS _source_file,
    t.ts AS txn_timestamp,
    CAST(t.ts AS DATE) AS txn_date,
    CAST(hour(t.ts) AS INTEGER) AS txn_hour,
    CASE WHEN r.rate IS NOT NULL THEN CAST(round(t.amount_dec * r.rate, 2) AS DECIMAL(28,10))
         ELSE t.amount_dec END AS amount_usd_dec,
    TIMESTAMP '2000-01-01 00:00:00' AS _silver_timestamp
  FROM typed t LEFT JOIN rates r ON t.currency = r.code
), flagged AS (
  SELECT
    transaction_id, user_id, merchant_name, merchant_category, amount, currency, card_type, country,
    is_online, status, _ingest_timestamp, _source_file, txn_timestamp, txn_date, txn_hour,
    CAST(amount_usd_dec AS DOUBLE) AS amount_usd, _silver_timestamp, amount_usd_dec,
    coalesce(amount_usd_dec > 0, FALSE) AS dq_valid_amount,
    coalesce(amount_usd_dec < 50000, FALSE) AS dq_valid_amount_ceiling,
    transaction_id IS NOT NULL AS dq_no_null_txn_id,
    user_id IS NOT NULL AS dq_no_null_user,
    coalesce(status IN ('completed', 'pending', 'failed'), FALSE) AS dq_valid_status,
    txn_timestamp IS NOT NULL AS dq_valid_timestamp,
    coalesce(currency IN ('USD', 'EUR', 'GBP', 'CAD'), FALSE) AS dq_valid_currency
  FROM cleaned
), verdicts AS (
  SELECT *, dq_valid_amount AND dq_valid_amount_ceiling AND dq_no_null_txn_id AND dq_no_null_user
            AND dq_valid_status AND dq_valid_timestamp AND dq_valid_currency AS _dq_passed
  FROM flagged
), dedup_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY _dq_passed DESC, _source_file DESC, transaction_id DESC NULLS LAST, user_id DESC NULLS LAST,
             merchant_name DESC NULLS LAST, merchant_category DESC NULLS LAST, amount DESC NULLS LAST,
             currency DESC NULLS LAST, card_type DESC NULLS LAST, country DESC NULLS LAST,
             is_online DESC NULLS LAST, status DESC NULLS LAST, _ingest_timestamp DESC NULLS LAST,
             _source_file DESC NULLS LAST, txn_timestamp DESC NULLS LAST, txn_date DESC NULLS LAST,
             txn_hour DESC NULLS LAST, amount_usd DESC NULLS LAST) AS dedup_rank
  FROM verdicts
), survivors AS (
  SELECT * EXCLUDE (dedup_rank) FROM dedup_ranked WHERE transaction_id IS NULL OR dedup_rank = 1
), silver AS (
  SELECT transaction_id, user_id, merchant_name, merchant_category, amount, currency, card_type, country,
         is_online, status, _ingest_timestamp, _source_file, txn_timestamp, txn_date, txn_hour, amount_usd,
         _silver_timestamp, amount_usd_dec, CAST(amount AS DECIMAL(28,10)) AS amount_dec
  FROM survivors WHERE _dq_passed
), quarantine AS (
  SELECT *, concat_ws(', ',
      CASE WHEN NOT dq_valid_amount THEN 'dq_valid_amount' END,
      CASE WHEN NOT dq_valid_amount_ceiling THEN 'dq_valid_amount_ceiling' END,
      CASE WHEN NOT dq_no_null_txn_id THEN 'dq_no_null_txn_id' END,
      CASE WHEN NOT dq_no_null_user THEN 'dq_no_null_user' END,
      CASE WHEN NOT dq_valid_status THEN 'dq_valid_status' END,
      CASE WHEN NOT dq_valid_timestamp THEN 'dq_valid_timestamp' END,
      CASE WHEN NOT dq_valid_currency THEN 'dq_valid_currency' END) AS _quarantine_reason
  FROM survivors WHERE NOT _dq_passed
)
