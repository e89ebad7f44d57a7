WITH own AS (
    SELECT * FROM report_rows
    WHERE identity = (SELECT identity FROM report_rows GROUP BY ALL ORDER BY count(DISTINCT attack) DESC, identity LIMIT 1)
)
SELECT section, risk_type, txn_time AS transaction_timestamp, from_bank, account, to_bank, account_4, amount_received,
    receiving_currency, amount_paid, payment_currency, payment_format, is_laundering, pattern_name, attack_details,
    attack_n, if(flagged, 'High Alert', 'Normal') AS status
FROM (
    SELECT 'transaction' AS section, * FROM own
    UNION ALL SELECT 'attack', * FROM report_rows WHERE attack IN (SELECT attack FROM own)
    UNION ALL SELECT 'sender', * FROM report_rows
    WHERE sender IN (SELECT sender FROM own) OR receiver IN (SELECT sender FROM own)
    UNION ALL SELECT 'receiver', * FROM report_rows
    WHERE sender IN (SELECT receiver FROM own) OR receiver IN (SELECT receiver FROM own)
)
