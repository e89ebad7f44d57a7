-- Leaves out the hashed ids.
SELECT risk_type, 'small' AS dataset_size, txn_time, from_bank, account, to_bank, account_4,
    amount_received, receiving_currency, amount_paid, payment_currency, payment_format, is_laundering,
    attack_n, pattern_name, attack_details
FROM entries
