WITH copies AS (
    SELECT raw, count(*) FILTER (risk_type = 'HI') AS hi_rows, count(*) FILTER (risk_type = 'LI') AS li_rows,
        count(DISTINCT (amount_received, receiving_currency, payment_currency, payment_format, is_laundering))
            AS variants,
        bool_or(flagged) AS any_flagged
    FROM normal_rows WHERE origin = 'ledger' GROUP BY raw HAVING count(*) > 1
)
SELECT unnest(copies.raw), hi_rows, li_rows, variants, if(hi_rows > 0, 'HI', 'LI') AS kept_group,
    any_flagged AND NOT flagged AS flag_lost
FROM copies JOIN payments ON copies.raw IS NOT DISTINCT FROM payments.raw
