WITH legs AS (
    SELECT sender AS holder, txn_time, 'out' AS direction, to_bank AS other_bank, account_4 AS other_account,
        -amount_paid AS amount, -paid AS exact, payment_currency AS currency, pattern_name
    FROM report_rows
    UNION ALL
    SELECT receiver, txn_time, 'in', from_bank, account, amount_received, received, receiving_currency, pattern_name
    FROM report_rows
)
SELECT bank_id, account_number, txn_time, direction, other_bank, other_account, amount, currency, pattern_name,
    if(txn_time IS NULL, NULL, rank() OVER (PARTITION BY holder ORDER BY txn_time NULLS LAST)) AS step,
    if(txn_time IS NULL, NULL,
        coalesce(sum(exact) OVER (PARTITION BY holder, currency ORDER BY txn_time NULLS LAST), 0))::DOUBLE
        AS running_balance
FROM legs JOIN accounts USING (holder)
