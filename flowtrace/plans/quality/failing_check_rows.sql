WITH staged AS (
    SELECT 'stg_patterns' AS table_name, * FROM entries
    UNION ALL BY NAME SELECT 'stg_trans' AS table_name, * FROM report_rows
)
SELECT table_name, column_name, check_name, risk_type, txn_time, from_bank, account, to_bank, account_4,
    amount_received, amount_paid
FROM (
    SELECT *, 'amount_received' AS column_name, 'non_negative' AS check_name FROM staged WHERE amount_received < 0
    UNION ALL SELECT *, 'amount_paid', 'non_negative' FROM staged WHERE amount_paid < 0
    UNION ALL SELECT *, 'is_laundering', 'not_null' FROM staged WHERE is_laundering IS NULL AND table_name = 'stg_trans'
)
