SELECT risk_type, txn_time AS transaction_timestamp, from_bank, account, to_bank, account_4,
    amount_received, receiving_currency, amount_paid, payment_currency, payment_format
FROM orphans
