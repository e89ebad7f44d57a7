WITH RECURSIVE walk AS (
    SELECT case_id, holder, 0 AS hop FROM leads
    UNION SELECT case_id, sender, hop + 1 FROM walk JOIN links ON receiver = holder WHERE flagged AND hop < 3
)
SELECT case_id, bank_id, account_number, min(hop)::BIGINT AS hop FROM walk JOIN accounts USING (holder) GROUP BY ALL
