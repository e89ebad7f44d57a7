WITH named AS (SELECT *, 'account:' || bank_id || ':' || account_number AS node FROM accounts)
SELECT 'pays' AS edge_type, a.node AS source_node, b.node AS target_node,
    count(*) AS payments, count(*) FILTER (flagged) AS flagged_payments
FROM payments JOIN named a ON a.holder = sender JOIN named b ON b.holder = receiver GROUP BY ALL
UNION
SELECT 'held_at', node, 'bank:' || bank_id, NULL, NULL FROM named
WHERE holder IN (SELECT holder FROM masters UNION SELECT sender FROM payments UNION SELECT receiver FROM payments)
UNION
SELECT 'owns', 'entity:' || entity_id, node, NULL, NULL
FROM masters JOIN named USING (holder) WHERE entity_id IS NOT NULL
