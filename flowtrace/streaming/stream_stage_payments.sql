SELECT risk_type, txn_time, from_bank, account, to_bank, account_4, amount_received, receiving_currency,
    amount_paid, payment_currency, payment_format, is_laundering,
    count(*) OVER (PARTITION BY raw) AS messages, min(arrived_at) OVER (PARTITION BY raw) AS first_arrived_at
FROM messages
QUALIFY row_number() OVER (
    PARTITION BY raw
    ORDER BY risk_type, amount_received, receiving_currency, payment_currency, payment_format, is_laundering
) = 1
