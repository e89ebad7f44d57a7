WITH sent AS (
    SELECT sender AS holder, sum(paid) AS total, count(*) AS n, count(DISTINCT attack) AS attacks,
        sum(paid) FILTER (flagged) AS laundered
    FROM report_rows GROUP BY ALL
), got AS (
    SELECT receiver AS holder, sum(received) AS total, count(*) AS n, count(DISTINCT attack) AS attacks,
        sum(received) FILTER (flagged) AS laundered
    FROM report_rows GROUP BY ALL
)
SELECT entity_name, entity_id, bank_name, bank_id, account_number, risk_type,
    (coalesce(got.total, 0) - coalesce(sent.total, 0))::DOUBLE AS current_balance,
    coalesce(got.attacks, 0) + coalesce(sent.attacks, 0) AS used_in_attacks,
    coalesce(got.n, 0) + coalesce(sent.n, 0) AS total_transactions,
    (coalesce(got.laundered, 0) + coalesce(sent.laundered, 0))::DOUBLE AS total_laundering_value
FROM masters LEFT JOIN sent USING (holder) LEFT JOIN got USING (holder)
