WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT holder, count(*) OVER () AS n, holder NOT IN (SELECT sender FROM links) AS dead_end
    FROM (SELECT sender AS holder FROM links UNION SELECT receiver FROM links)
), portions AS MATERIALIZED (
    SELECT sender, receiver, weight / sum(weight) OVER (PARTITION BY sender) AS portion FROM links
), ranks AS (
    SELECT 0 AS step, holder, 1 / n AS score FROM nodes
    UNION ALL
    SELECT own.step + 1, own.holder,
        0.15 / n + 0.85 * (coalesce(sum(payer.score * portion), 0) + sum(if(dead_end, own.score, 0)) OVER () / n)
    FROM ranks own JOIN nodes USING (holder)
    LEFT JOIN portions ON receiver = own.holder LEFT JOIN ranks payer ON payer.holder = sender
    WHERE own.step < 20 GROUP BY own.step, own.holder, own.score, n, dead_end
)
SELECT bank_id, account_number, score FROM ranks JOIN accounts USING (holder) WHERE step = 20
