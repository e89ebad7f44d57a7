SELECT delivery_id, line_no, risk_type, timestamp_text, raw.from_bank, raw.account, raw.to_bank, raw.account_4,
    amount_received, receiving_currency, amount_paid, payment_currency, payment_format, is_laundering
FROM normal_rows WHERE origin = 'ledger file'
