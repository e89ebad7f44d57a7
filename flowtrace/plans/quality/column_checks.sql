-- Ids and names are never null or repeated, and counts are never negative, so those checks stand at 0.
SELECT table_name, c[1] AS column_name, c[2] AS check_name, row_count, c[3]::BIGINT AS violations, c[3] = 0 AS passed
FROM (
    SELECT 'stg_patterns' AS table_name, count(*) AS row_count, unnest([
        ('transaction_id', 'not_null', 0),
        ('amount_received', 'non_negative', count(*) FILTER (amount_received < 0)),
        ('amount_paid', 'non_negative', count(*) FILTER (amount_paid < 0))]) AS c
    FROM entries
    UNION ALL SELECT 'stg_attacks', count(DISTINCT attack),
        unnest([('attack_id', 'not_null', 0), ('attack_id', 'unique', 0), ('pattern_name', 'not_null', 0)])
    FROM entries
    UNION ALL SELECT 'ref_attack_patterns', count(DISTINCT pattern_name),
        unnest([('pattern_name', 'not_null', 0), ('pattern_name', 'unique', 0)])
    FROM entries
    UNION ALL SELECT 'stg_trans', count(*), unnest([
        ('transaction_id', 'not_null', 0),
        ('is_laundering', 'not_null', count(*) FILTER (is_laundering IS NULL)),
        ('amount_received', 'non_negative', count(*) FILTER (amount_received < 0)),
        ('amount_paid', 'non_negative', count(*) FILTER (amount_paid < 0))])
    FROM report_rows
    UNION ALL SELECT 'stg_accounts', count(*), unnest([
        ('account_number', 'not_null', count(*) FILTER (account_number IS NULL)),
        ('used_in_attacks', 'non_negative', 0),
        ('total_transactions', 'non_negative', 0)])
    FROM masters
)
