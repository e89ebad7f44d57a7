SELECT *, flagged_payments / payments AS flagged_rate, orphans / nullif(flagged_payments, 0) AS orphan_share
FROM (
    SELECT risk_type, txn_month, payment_format, count(DISTINCT payment_no) AS payments,
        count(DISTINCT payment_no) FILTER (flagged) AS flagged_payments,
        count(*) FILTER (flagged AND attack IS NULL) AS orphans
    FROM report_rows GROUP BY ALL
)
