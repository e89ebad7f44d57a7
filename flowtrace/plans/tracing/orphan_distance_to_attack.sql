WITH RECURSIVE hops AS MATERIALIZED (SELECT sender, receiver FROM links WHERE flagged),
reach (attack, holder, distance) USING KEY (attack, holder) AS (
    SELECT attack, holder, 0::BIGINT FROM attack_accounts
    UNION ALL
    SELECT DISTINCT reach.attack, receiver, reach.distance + 1
    FROM reach JOIN hops ON sender = reach.holder
    ANTI JOIN recurring.reach known ON known.attack = reach.attack AND known.holder = receiver
), nearest AS (
    SELECT * FROM reach JOIN (SELECT DISTINCT * EXCLUDE (holder) FROM attack_accounts) USING (attack)
    QUALIFY row_number() OVER (PARTITION BY holder ORDER BY distance, risk_type, attack_n) = 1
)
SELECT raw.*, orphans.risk_type, distance AS hops, nearest.risk_type AS attack_risk_type,
    nearest.attack_n, nearest.pattern_name
FROM orphans LEFT JOIN nearest ON holder = sender
