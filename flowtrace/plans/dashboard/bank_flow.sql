WITH flows AS (
    SELECT from_bank, to_bank, payment_currency, count(*) AS row_count, count(DISTINCT sender) AS senders,
        coalesce(sum(paid), 0) AS total, coalesce(sum(paid) FILTER (flagged), 0) AS alert
    FROM report_rows WHERE from_bank IS NOT NULL AND to_bank IS NOT NULL GROUP BY ALL
)
SELECT f.* EXCLUDE (total, alert), f.total::DOUBLE AS total_paid, f.alert::DOUBLE AS alert_paid,
    (f.total - coalesce(back.total, 0))::DOUBLE AS net_paid
FROM flows f LEFT JOIN flows back ON back.from_bank = f.to_bank AND back.to_bank = f.from_bank
    AND back.payment_currency IS NOT DISTINCT FROM f.payment_currency
