SELECT CASE grouping(risk_type, txn_month) WHEN 0 THEN 'month' WHEN 1 THEN 'group' ELSE 'all' END AS grain,
    risk_type, txn_month, count(*) AS row_count, count(*) FILTER (flagged) AS alert_rows,
    count(*) FILTER (flagged AND attack IS NULL) AS orphan_rows, count(DISTINCT attack) AS attack_count,
    coalesce(len(list_distinct(list(sender) || list(receiver))), 0) AS account_count,
    coalesce(len(list_distinct(list(from_bank) || list(to_bank))), 0) AS bank_count
FROM report_rows GROUP BY ROLLUP (risk_type, txn_month)
