WITH moves AS (SELECT * FROM feed_events WHERE on_time AND sender <> receiver)
SELECT risk_type, txn_time, from_bank, account, to_bank, account_4, amount_paid, payment_currency
FROM moves t WHERE amount_paid > 0 AND EXISTS (
    SELECT * FROM moves r
    WHERE r.receiver = t.sender AND r.receiving_currency = t.payment_currency
        AND r.txn_time < t.txn_time AND t.txn_time <= r.txn_time + INTERVAL 24 HOURS
        AND t.paid BETWEEN 0.9 * r.received AND r.received
)
