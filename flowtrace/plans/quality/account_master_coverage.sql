WITH mentions AS (
    SELECT holder, 'master' AS role, entity_id, NULL AS txn_time FROM masters
    UNION ALL SELECT sender, 'sender', NULL, txn_time FROM payments
    UNION ALL SELECT receiver, 'receiver', NULL, txn_time FROM payments
)
SELECT bank_id, account_number,
    CASE WHEN bool_and(role <> 'master') THEN 'unlisted' WHEN bool_and(role = 'master') THEN 'idle' ELSE 'active' END
        AS status,
    count(*) FILTER (role = 'master') AS master_rows, count(DISTINCT entity_id) AS owners,
    count(*) FILTER (role = 'sender') AS sent_count, count(*) FILTER (role = 'receiver') AS received_count,
    min(txn_time) AS first_time, max(txn_time) AS last_time
FROM mentions JOIN accounts USING (holder) GROUP BY ALL
