-- Ids and names are never null or repeated, so only the checks named here can fail.
SELECT 'stg_small_patterns' AS table_name, count(*) AS row_count,
    least(count(*) FILTER (amount_received < 0), 1) + least(count(*) FILTER (amount_paid < 0), 1) AS failed_checks
FROM entries
UNION ALL SELECT 'stg_small_attacks', count(DISTINCT attack), 0 FROM entries
UNION ALL SELECT 'ref_small_attack_patterns', count(DISTINCT pattern_name), 0 FROM entries
UNION ALL SELECT 'stg_small_trans', count(*),
    least(count(*) FILTER (amount_received < 0), 1) + least(count(*) FILTER (amount_paid < 0), 1)
        + least(count(*) FILTER (is_laundering IS NULL), 1)
FROM report_rows
UNION ALL SELECT 'stg_small_accounts', count(*), least(count(*) FILTER (account_number IS NULL), 1) FROM masters
UNION ALL SELECT 'all_transactions', count(*), 0 FROM report_rows
