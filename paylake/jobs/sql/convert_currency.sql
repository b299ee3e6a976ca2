SELECT t.transaction_id, t.landing_file, t.currency, CAST(t.amount_dec AS DOUBLE) AS amount,
       CAST(CASE WHEN r.rate IS NOT NULL THEN round(t.amount_dec * r.rate, 2) ELSE t.amount_dec END AS DOUBLE) AS amount_usd
FROM typed t LEFT JOIN rates r ON t.currency = r.code
