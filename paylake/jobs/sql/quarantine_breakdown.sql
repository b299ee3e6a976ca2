SELECT _quarantine_reason, count(*) AS count FROM quarantine GROUP BY 1 ORDER BY count DESC, _quarantine_reason
