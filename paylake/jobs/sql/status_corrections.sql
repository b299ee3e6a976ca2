, st AS (
  SELECT transaction_id, list_sort(list(DISTINCT lower(trim(status, ' ')))) AS statuses
  FROM txn_landing WHERE transaction_id IS NOT NULL AND status IS NOT NULL
  GROUP BY transaction_id HAVING count(DISTINCT lower(trim(status, ' '))) >= 2
)
SELECT st.transaction_id, st.statuses, s.status AS silver_status
FROM st LEFT JOIN silver s USING (transaction_id)
