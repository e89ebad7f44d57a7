SELECT from_bank, account, to_bank, account_4, payment_currency, count(*) AS row_count,
    count(*) FILTER (flagged) AS alert_rows, count(DISTINCT attack) AS attack_count,
    coalesce(sum(paid), 0)::DOUBLE AS total_paid, min(txn_time) AS first_time, max(txn_time) AS last_time
FROM report_rows GROUP BY ALL
