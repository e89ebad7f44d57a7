SELECT risk_type, txn_time AS transaction_timestamp, from_bank, account, to_bank, account_4,
    amount_paid, payment_currency, payment_format, pattern_name, attack_details,
    (SELECT min(entity_id) FROM masters m WHERE m.risk_type = r.risk_type AND holder = sender) AS sender_entity_id,
    (SELECT min(entity_id) FROM masters m WHERE m.risk_type = r.risk_type AND holder = receiver) AS receiver_entity_id
FROM report_rows r WHERE flagged
