WITH legs AS (
    SELECT sender AS holder, 'out' AS direction, paid AS amount, attack, flagged FROM report_rows
    UNION ALL SELECT receiver, 'in', received, attack, flagged FROM report_rows
)
SELECT bank_id, account_number, direction, count(*) AS row_count, coalesce(sum(amount), 0)::DOUBLE AS total_amount,
    count(DISTINCT attack) AS attack_count, coalesce(sum(amount) FILTER (flagged), 0)::DOUBLE AS laundering_value
FROM legs JOIN accounts USING (holder) GROUP BY ALL
