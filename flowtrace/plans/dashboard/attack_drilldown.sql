SELECT risk_type, attack_n, pattern_name, attack_details, txn_time, from_bank, account, to_bank, account_4,
    amount_paid, payment_currency, count(*) OVER (PARTITION BY attack) AS attack_rows,
    if(txn_time IS NULL, NULL, rank() OVER (PARTITION BY attack ORDER BY txn_time NULLS LAST)) AS step,
    date_diff('minute', min(txn_time) OVER (PARTITION BY attack), txn_time) AS minutes_since_start
FROM report_rows WHERE attack IS NOT NULL
