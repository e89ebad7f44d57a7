WITH raw_counts AS (
    SELECT 'HI' AS risk_type, count(*) AS raw_rows FROM hi_trans UNION ALL SELECT 'LI', count(*) FROM li_trans
)
SELECT risk_type, raw_rows, raw_rows - count(DISTINCT payment_no) AS dropped_copies,
    count(DISTINCT payment_no) AS payments,
    count(DISTINCT payment_no) FILTER (attack IS NOT NULL) AS matched_payments,
    count(payment_no) - count(DISTINCT payment_no) AS extra_label_rows, count(payment_no) AS report_rows,
    count(DISTINCT payment_no) FILTER (flagged) AS flagged_payments,
    count(payment_no) FILTER (flagged AND attack IS NULL) AS orphans,
    count(DISTINCT payment_no) FILTER (NOT flagged AND attack IS NOT NULL) AS logged_not_flagged
FROM raw_counts LEFT JOIN report_rows USING (risk_type) GROUP BY risk_type, raw_rows
