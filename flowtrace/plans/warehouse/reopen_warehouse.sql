WITH groups (risk_type, prefix) AS (VALUES ('HI', 'ext_hi_small_'), ('LI', 'ext_li_small_'))
SELECT prefix || 'trans' AS table_name, 'raw' AS kind, count(raw.risk_type) AS row_count,
    count(*) FILTER (is_laundering = 1) AS flagged_rows
FROM groups LEFT JOIN ledger_rows raw USING (risk_type) GROUP BY prefix
UNION ALL SELECT prefix || 'accounts', 'raw', count(origin), NULL FROM groups LEFT JOIN masters USING (risk_type)
GROUP BY prefix
UNION ALL SELECT prefix || 'patterns', 'raw', count(attack), count(*) FILTER (flagged)
FROM groups LEFT JOIN entries USING (risk_type) GROUP BY prefix
UNION ALL SELECT 'stg_small_patterns', 'published', count(*), count(*) FILTER (flagged) FROM entries
UNION ALL SELECT 'stg_small_attacks', 'published', count(DISTINCT attack), NULL FROM entries
UNION ALL SELECT 'ref_small_attack_patterns', 'published', count(DISTINCT pattern_name), NULL FROM entries
UNION ALL SELECT unnest(['stg_small_trans', 'all_transactions']), 'published', count(*), count(*) FILTER (flagged)
FROM report_rows
UNION ALL SELECT 'stg_small_accounts', 'published', count(*), NULL FROM masters
UNION ALL SELECT 'payment_attacks', 'view', count(*), NULL FROM payments
UNION ALL SELECT 'smoke_test', 'view', 1, NULL
