WITH RECURSIVE hops AS MATERIALIZED (SELECT sender, receiver FROM links WHERE flagged),
reach AS (SELECT sender AS a, receiver AS b FROM hops UNION SELECT a, receiver FROM reach JOIN hops ON sender = b),
members AS (
    SELECT a AS holder, min(b) AS circle, count(*) AS circle_accounts
    FROM (SELECT a, b FROM reach INTERSECT SELECT b, a FROM reach) GROUP BY ALL
)
SELECT own.bank_id, own.account_number,
    head.bank_id AS circle_bank, head.account_number AS circle_account, circle_accounts
FROM members JOIN accounts own USING (holder) JOIN accounts head ON head.holder = circle
