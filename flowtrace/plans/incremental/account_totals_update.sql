WITH legs AS (
    SELECT sender AS holder, true AS sent, coalesce(paid, 0) AS debit, 0 AS credit, delivery_id FROM merged_payments
    UNION ALL SELECT receiver, false, 0, coalesce(received, 0), delivery_id FROM merged_payments
)
SELECT bank_id, account_number, count(*) FILTER (sent) AS sent_count, count(*) FILTER (NOT sent) AS received_count,
    sum(debit)::DOUBLE AS total_debited, sum(credit)::DOUBLE AS total_credited,
    sum(credit - debit)::DOUBLE AS current_balance, count(delivery_id) AS new_legs
FROM legs JOIN accounts USING (holder) GROUP BY ALL
