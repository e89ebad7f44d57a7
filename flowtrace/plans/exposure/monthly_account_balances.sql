WITH legs AS (
    SELECT sender AS holder, payment_currency AS currency, txn_month, coalesce(paid, 0) AS debit, 0 AS credit
    FROM payments
    UNION ALL SELECT receiver, receiving_currency, txn_month, 0, coalesce(received, 0) FROM payments
)
SELECT bank_id, account_number, currency, txn_month, sum(debit)::DOUBLE AS debited, sum(credit)::DOUBLE AS credited,
    (sum(sum(credit - debit)) OVER (PARTITION BY bank_id, account_number, currency ORDER BY txn_month))::DOUBLE
        AS closing_balance
FROM legs JOIN accounts USING (holder) WHERE txn_month IS NOT NULL GROUP BY bank_id, account_number, currency, txn_month
