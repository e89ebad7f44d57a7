SELECT risk_type, p.txn_time, p.from_bank, p.account, p.to_bank, p.account_4, p.amount_received, p.receiving_currency,
    p.amount_paid, p.payment_currency, p.payment_format, p.is_laundering, entries.attack_n, p.delivery_id
FROM merged_payments p LEFT JOIN entries USING (risk_type, identity)
