WITH cells AS (
    SELECT risk_type, unnest([
        {name: 'timestamp_text', raw: timestamp_text, normal: txn_time::VARCHAR},
        {name: 'from_bank', raw: raw.from_bank, normal: from_bank},
        {name: 'to_bank', raw: raw.to_bank, normal: to_bank},
        {name: 'account', raw: raw.account, normal: account},
        {name: 'account_4', raw: raw.account_4, normal: account_4},
        {name: 'amount_received', raw: received::VARCHAR, normal: NULL},
        {name: 'receiving_currency', raw: receiving_currency, normal: NULL},
        {name: 'amount_paid', raw: paid::VARCHAR, normal: NULL},
        {name: 'payment_currency', raw: payment_currency, normal: NULL},
        {name: 'payment_format', raw: payment_format, normal: NULL},
        {name: 'is_laundering', raw: is_laundering::VARCHAR, normal: NULL}], recursive := true)
    FROM normal_rows WHERE origin = 'ledger'
), wanted AS (SELECT column_name AS name, unnest(['HI', 'LI']) AS risk_type FROM (DESCRIBE hi_trans))
SELECT wanted.risk_type, wanted.name AS column_name, count(cells.name) AS row_count,
    count(cells.name) - count(raw) AS null_count, count(DISTINCT raw) AS distinct_count,
    count(*) FILTER (cells.name <> 'timestamp_text' AND raw <> normal) AS respelled_count,
    count(raw) FILTER (normal IS NULL AND (
        cells.name = 'timestamp_text' OR (cells.name LIKE '%_bank' AND regexp_matches(raw, '[^\t-\r\x{85}\pZ]'))
    )) AS unreadable_count
FROM wanted LEFT JOIN cells ON cells.name = wanted.name AND cells.risk_type = wanted.risk_type GROUP BY ALL
