WITH RECURSIVE hops AS MATERIALIZED (SELECT sender, receiver FROM links WHERE flagged),
ties AS MATERIALIZED (SELECT sender AS a, receiver AS b FROM hops UNION SELECT receiver, sender FROM hops),
joined AS (SELECT a AS holder, a AS other FROM ties UNION SELECT holder, b FROM joined JOIN ties ON a = other),
members AS (SELECT holder, min(other) AS ring FROM joined GROUP BY ALL),
rings AS (
    SELECT ring, count(DISTINCT holder) AS ring_accounts, count(DISTINCT bank_id) AS ring_banks,
        count(sender) AS ring_links
    FROM members JOIN accounts USING (holder) LEFT JOIN hops ON sender = holder GROUP BY ALL
)
SELECT own.bank_id, own.account_number, head.bank_id AS ring_bank, head.account_number AS ring_account,
    ring_accounts, ring_banks, ring_links
FROM members JOIN rings USING (ring) JOIN accounts own USING (holder) JOIN accounts head ON head.holder = ring
