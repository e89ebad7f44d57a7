WITH legs AS (
    SELECT sender AS holder, paid AS amount, -paid AS change, flagged, txn_time FROM feed_events
    UNION ALL SELECT receiver, received, received, flagged, txn_time FROM feed_events
)
SELECT bank_id, account_number, count(*) AS total_transactions, coalesce(sum(change), 0)::DOUBLE AS current_balance,
    coalesce(sum(amount) FILTER (flagged), 0)::DOUBLE AS total_laundering_value, max(txn_time) AS last_time
FROM legs JOIN accounts USING (holder) GROUP BY ALL
