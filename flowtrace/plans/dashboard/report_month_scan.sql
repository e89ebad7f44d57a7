SELECT txn_time::DATE AS txn_date, if(flagged, 'High Alert', 'Normal') AS status, payment_currency,
    count(*) AS row_count, count(attack) AS attack_rows, coalesce(sum(paid), 0)::DOUBLE AS total_paid
FROM report_rows WHERE txn_time >= '2024-12-15' AND txn_time < '2025-02-01' GROUP BY ALL
