WITH rates AS (
    SELECT txn_month, bank_id, count(*) AS payments, count(*) FILTER (flagged) AS flagged_payments,
        count(*) FILTER (flagged) / count(*) AS flagged_rate
    FROM (SELECT *, unnest(list_distinct([from_bank, to_bank])) AS bank_id FROM payments WHERE txn_time IS NOT NULL)
    GROUP BY ALL
)
SELECT r.*, rank() OVER (PARTITION BY r.txn_month ORDER BY r.flagged_rate DESC) AS risk_rank,
    earlier.flagged_rate AS previous_rate
FROM rates r
LEFT JOIN rates earlier ON earlier.bank_id = r.bank_id AND earlier.txn_month + INTERVAL 1 MONTH = r.txn_month
