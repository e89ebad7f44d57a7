WITH RECURSIVE hops AS MATERIALIZED (
    SELECT risk_type, line_no, attack_n, sender, receiver, txn_time
    FROM entries WHERE sender <> receiver AND txn_time IS NOT NULL
), chains AS (
    SELECT *, 1::BIGINT AS links FROM hops
    UNION
    SELECT hops.*, links + 1 FROM chains JOIN hops USING (risk_type, attack_n)
    WHERE hops.sender = chains.receiver AND hops.txn_time > chains.txn_time
)
SELECT risk_type, line_no, attack_n, max(links) AS layer,
    max(max(links)) OVER (PARTITION BY risk_type, attack_n) AS attack_depth
FROM chains GROUP BY risk_type, line_no, attack_n
