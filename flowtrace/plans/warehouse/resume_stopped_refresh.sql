SELECT txn_month, risk_type, count(*) AS row_count, count(DISTINCT identity) AS transaction_ids,
    count(attack) AS attack_rows, count(*) FILTER (flagged) AS alert_rows
FROM report_rows GROUP BY ALL
