SELECT risk_type, pattern_name, payment_currency, count(*) AS row_count, count(DISTINCT attack) AS attack_count,
    len(list_distinct(list(sender) || list(receiver))) AS account_count,
    coalesce(sum(paid), 0)::DOUBLE AS total_paid, max(amount_paid) AS max_paid
FROM report_rows WHERE flagged OR attack IS NOT NULL GROUP BY ALL
