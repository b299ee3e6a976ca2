SELECT r.rule_order, r.rule_name,
       (SELECT count(*) FROM quarantine q WHERE
          CASE r.rule_name WHEN 'dq_valid_amount' THEN NOT q.dq_valid_amount
                           WHEN 'dq_valid_amount_ceiling' THEN NOT q.dq_valid_amount_ceiling
                           WHEN 'dq_no_null_txn_id' THEN NOT q.dq_no_null_txn_id
                           WHEN 'dq_no_null_user' THEN NOT q.dq_no_null_user
                           WHEN 'dq_valid_status' THEN NOT q.dq_valid_status
                           WHEN 'dq_valid_timestamp' THEN NOT q.dq_valid_timestamp
                           WHEN 'dq_valid_currency' THEN NOT q.dq_valid_currency END) AS failed_rows
FROM dq_rules r
