WITH RECURSIVE walk AS (
    SELECT case_id, holder, [holder] AS stops, bank_id || ':' || account_number AS trail
    FROM leads JOIN accounts USING (holder)
    UNION
    SELECT case_id, receiver, stops || [receiver], trail || '>' || bank_id || ':' || account_number
    FROM walk JOIN links ON sender = walk.holder JOIN accounts ON accounts.holder = receiver
    WHERE flagged AND len(stops) <= 3
)
SELECT case_id, bank_id, account_number, len(stops) - 1 AS hop, trail FROM walk JOIN accounts USING (holder)
QUALIFY row_number() OVER (PARTITION BY case_id, holder ORDER BY len(stops), stops) = 1
