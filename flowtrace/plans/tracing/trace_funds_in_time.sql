WITH RECURSIVE hops AS MATERIALIZED (SELECT sender, receiver, txn_time FROM transfers WHERE flagged),
trail AS (
    SELECT case_id, receiver AS holder, txn_time AS arrival
    FROM leads JOIN hops ON sender = holder WHERE follow_from IS NULL OR txn_time >= follow_from
    UNION SELECT case_id, receiver, txn_time FROM trail JOIN hops ON sender = holder AND txn_time >= arrival
)
SELECT case_id, bank_id, account_number, min(arrival) AS reached_at FROM trail JOIN accounts USING (holder) GROUP BY ALL
