WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT holder, holder IN (SELECT holder FROM attack_accounts) AS is_source
    FROM (SELECT sender AS holder FROM links UNION SELECT receiver FROM links)
), spread AS (
    SELECT 0 AS step, holder, is_source::INT::DOUBLE AS share FROM nodes
    UNION ALL
    SELECT own.step + 1, own.holder, if(is_source, 1, coalesce(sum(payer.share * weight) / sum(weight), 0))
    FROM spread own JOIN nodes USING (holder)
    LEFT JOIN links ON receiver = own.holder LEFT JOIN spread payer ON payer.holder = sender
    WHERE own.step < 5 GROUP BY own.step, own.holder, is_source
)
SELECT bank_id, account_number, is_source, share AS illicit_share
FROM spread JOIN nodes USING (holder) JOIN accounts USING (holder) WHERE step = 5
