SELECT bank_id, account_number, count(DISTINCT attack) AS attack_count,
    count(DISTINCT attack) FILTER (holder = sender) + count(DISTINCT attack) FILTER (holder = receiver)
        - count(DISTINCT attack) AS relay_attacks,
    list_sort(list_distinct(list(pattern_name))) AS pattern_names,
    count(DISTINCT payment_no) FILTER (flagged) AS flagged_payments,
    count(DISTINCT payment_no) FILTER (attack IS NULL) AS orphan_payments
FROM (SELECT *, unnest([sender, receiver]) AS holder FROM report_rows WHERE flagged OR attack IS NOT NULL)
JOIN accounts USING (holder) GROUP BY ALL
