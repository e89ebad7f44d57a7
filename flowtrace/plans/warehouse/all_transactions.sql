-- Leaves out the hashed ids.
SELECT txn_time AS transaction_timestamp, from_bank, account, to_bank, account_4,
    amount_received, receiving_currency, amount_paid, payment_currency, payment_format, is_laundering,
    risk_type, 'small' AS dataset_size, pattern_name, attack_details, NULL::VARCHAR AS pattern_description,
    if(flagged, 'High Alert', 'Normal') AS status
FROM report_rows
