-- The shared terms in plain DuckDB SQL, over views named like the input tables.
-- Each job's .sql file builds on these. They are written to be obviously right, not to be fast.
WITH RECURSIVE
ledger_rows AS (
    SELECT 'HI' AS risk_type, * FROM hi_trans UNION ALL SELECT 'LI', * FROM li_trans
),

log_text AS (
    SELECT risk_type, line_no, regexp_replace(line_text, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS text
    FROM (SELECT 'HI' AS risk_type, * FROM hi_pattern_log UNION ALL SELECT 'LI', * FROM li_pattern_log)
),
log_lines AS (
    SELECT *,
        count(*) FILTER (marker = 'begin') OVER so_far AS attack_n,
        coalesce(marker IS NULL AND last_value(marker IGNORE NULLS) OVER so_far = 'begin', false) AS inside
    FROM (
        SELECT *, CASE
            WHEN starts_with(text, 'BEGIN LAUNDERING ATTEMPT') THEN 'begin'
            WHEN starts_with(text, 'END LAUNDERING ATTEMPT') THEN 'end' END AS marker
        FROM log_text WHERE text <> ''
    )
    WINDOW so_far AS (PARTITION BY risk_type ORDER BY line_no)
),
blocks AS (
    SELECT risk_type, attack_n, begin_line_no,
        regexp_replace(COLUMNS(['pattern_name', 'attack_details']), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
    FROM (
        SELECT risk_type, attack_n, line_no AS begin_line_no,
            if(text LIKE '%-%', regexp_extract(text, '-([^:]*)', 1), 'Unknown Pattern') AS pattern_name,
            CASE
                WHEN text LIKE '%-%:%' THEN regexp_extract(text, '(?s)-[^:]*:(.*)', 1)
                WHEN text LIKE '%-%' THEN 'No details provided'
                ELSE 'N/A' END AS attack_details
        FROM log_lines WHERE marker = 'begin'
    )
),
block_lines AS (
    SELECT risk_type, line_no, attack_n, pattern_name, attack_details, string_split(text, ',') AS fields
    FROM log_lines JOIN blocks USING (risk_type, attack_n) WHERE inside
),

landed AS (
    SELECT *, row_number() OVER (ORDER BY delivered_at NULLS LAST, delivery_id) AS turn
    FROM deliveries WHERE contains(file_name, 'Small')
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY delivered_at NULLS LAST, delivery_id) = 1
),
record_lines AS (
    SELECT delivery_id, turn, file_name, line_no, line_text, file_name[1:2] AS risk_type,
        if(regexp_matches(file_name, '^[HL]I-Small_Trans'), 'ledger file', 'account file') AS origin,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
        [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM delivery_lines JOIN landed USING (delivery_id)
    WHERE regexp_matches(file_name, '^[HL]I-Small_(Trans|accounts)')
    QUALIFY line_no > min(line_no) OVER (PARTITION BY delivery_id) AND regexp_matches(line_text, '[^\t-\r\x{85}\pZ]')
),

-- Log lines and file records alike, with the first thing that is wrong with each.
judged AS (
    SELECT *, CASE
        WHEN NOT well_quoted THEN 'quoting'
        WHEN len(fields) <> if(origin = 'account file', 5, 11) THEN 'field_count'
        WHEN NOT (is_decimal[6] AND is_decimal[8] AND is_integer[11]) THEN 'number'
        WHEN origin <> 'log' AND NOT is_integer[2] THEN 'bank_id'
        WHEN origin = 'ledger file' AND NOT is_integer[4] THEN 'bank_id' END AS fault
    FROM (
        SELECT *,
            [regexp_full_match(f, '([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)?') FOR f IN bare] AS is_decimal,
            [f = '' OR (regexp_full_match(f, '[+-]?[0-9]+') AND try_cast(f AS BIGINT) IS NOT NULL) FOR f IN bare]
                AS is_integer
        FROM (
            SELECT *, [regexp_replace(f, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') FOR f IN fields] AS bare
            FROM (SELECT 'log' AS origin, * FROM block_lines UNION ALL BY NAME SELECT * FROM record_lines)
        )
    )
),

-- Every ledger-shaped row: from the ledgers, the feed, the logs and the delivered files.
raw_rows AS (
    SELECT * REPLACE (
        if(isfinite(amount_received), amount_received, NULL) AS amount_received,
        if(isfinite(amount_paid), amount_paid, NULL) AS amount_paid)
    FROM (
        SELECT 'ledger' AS origin, 0 AS turn, * FROM ledger_rows
        UNION ALL BY NAME
        SELECT 'feed' AS origin, * FROM trans_feed
        UNION ALL BY NAME
        SELECT origin, risk_type, line_no, attack_n, pattern_name, attack_details, delivery_id, turn,
            nullif(fields[1], '') AS timestamp_text,
            nullif(fields[2], '') AS from_bank, nullif(fields[3], '') AS account,
            nullif(fields[4], '') AS to_bank, nullif(fields[5], '') AS account_4,
            try_cast(bare[6] AS DOUBLE) AS amount_received, nullif(fields[7], '') AS receiving_currency,
            try_cast(bare[8] AS DOUBLE) AS amount_paid, nullif(fields[9], '') AS payment_currency,
            nullif(fields[10], '') AS payment_format, try_cast(bare[11] AS BIGINT) AS is_laundering
        FROM judged WHERE fault IS NULL AND origin <> 'account file'
    )
),
normal_rows AS (
    SELECT *,
        -- A blank sorts below all digits, so these keys order like accounts do.
        from_bank || ' ' || account AS sender,
        to_bank || ' ' || account_4 AS receiver,
        coalesce(is_laundering = 1, false) AS flagged,
        amount_paid::DECIMAL(28, 6) AS paid,
        amount_received::DECIMAL(28, 6) AS received,
        date_trunc('month', txn_time)::DATE AS txn_month,
        concat(timestamp_text, from_bank, account, to_bank, account_4, amount_paid::DECIMAL(28, 6)) AS identity
    FROM (
        SELECT * EXCLUDE (bare, from_bank, account, to_bank, account_4),
            if(regexp_full_match(bare[1], '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}'),
                try_strptime(bare[1], '%Y/%m/%d %H:%M'), NULL) AS txn_time,
            try_cast(regexp_extract(bare[2], '^[+-]?[0-9]+$') AS BIGINT)::VARCHAR AS from_bank, bare[3] AS account,
            try_cast(regexp_extract(bare[4], '^[+-]?[0-9]+$') AS BIGINT)::VARCHAR AS to_bank, bare[5] AS account_4
        FROM (
            SELECT *,
                struct_pack(timestamp_text, from_bank, account, to_bank, account_4, amount_paid) AS raw,
                [regexp_replace(f, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
                    FOR f IN [timestamp_text, from_bank, account, to_bank, account_4]] AS bare
            FROM raw_rows
        )
    )
),

merged_payments AS MATERIALIZED (
    SELECT *, row_number() OVER () AS payment_no FROM normal_rows WHERE origin IN ('ledger', 'ledger file')
    QUALIFY row_number() OVER (
        PARTITION BY raw
        ORDER BY turn, risk_type, amount_received, receiving_currency, payment_currency, payment_format, is_laundering
    ) = 1
),
payments AS (
    SELECT * EXCLUDE (line_no, attack_n, pattern_name, attack_details) FROM merged_payments WHERE origin = 'ledger'
),
transfers AS (SELECT * FROM payments WHERE sender <> receiver AND txn_time IS NOT NULL),
links AS (
    SELECT sender, receiver, count(*) AS weight, bool_or(flagged) AS flagged
    FROM payments WHERE sender <> receiver GROUP BY ALL
),
entries AS MATERIALIZED (SELECT *, risk_type || attack_n AS attack FROM normal_rows WHERE origin = 'log'),
attack_accounts AS (
    SELECT DISTINCT risk_type, attack_n, pattern_name, attack, holder
    FROM (SELECT *, unnest([sender, receiver]) AS holder FROM entries) WHERE holder IS NOT NULL
),
report_rows AS (
    SELECT payments.*, attack, attack_n, pattern_name, attack_details
    FROM payments LEFT JOIN entries USING (risk_type, identity)
),
orphans AS (SELECT * FROM report_rows WHERE flagged AND attack IS NULL),

messages AS (
    SELECT *, coalesce(arrived_at BETWEEN txn_time AND txn_time + INTERVAL 24 HOURS, false) AS on_time
    FROM normal_rows WHERE origin = 'feed'
),
feed_events AS (
    SELECT * EXCLUDE (attack_n, pattern_name) FROM messages
    QUALIFY row_number() OVER (
        PARTITION BY raw,
            risk_type, amount_received, receiving_currency, payment_currency, payment_format, is_laundering
        ORDER BY on_time DESC, message_id
    ) = 1
),

account_records AS (
    SELECT delivery_id, turn, line_no, risk_type,
        nullif(fields[1], '') AS bank_name, nullif(fields[2], '') AS bank_id, nullif(fields[3], '') AS account_number,
        nullif(fields[4], '') AS entity_id, nullif(fields[5], '') AS entity_name
    FROM judged WHERE fault IS NULL AND origin = 'account file'
),
account_rows AS (
    SELECT *, bank_id || ' ' || account_number AS holder
    FROM (
        SELECT * REPLACE (
            try_cast(regexp_extract(bank_id, '^[\t-\r\x{85}\pZ]*([+-]?[0-9]+)[\t-\r\x{85}\pZ]*$', 1) AS BIGINT)::VARCHAR
                AS bank_id,
            regexp_replace(account_number, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS account_number)
        FROM (
            SELECT 'master' AS origin, 'HI' AS risk_type, * FROM hi_accounts
            UNION ALL BY NAME SELECT 'master' AS origin, 'LI' AS risk_type, * FROM li_accounts
            UNION ALL BY NAME SELECT 'account file' AS origin, * FROM account_records
            UNION ALL BY NAME SELECT 'case' AS origin, * FROM case_leads
        )
    )
),
masters AS (SELECT * FROM account_rows WHERE origin = 'master'),
leads AS (SELECT case_id, holder, follow_from FROM account_rows WHERE origin = 'case' AND holder IS NOT NULL),
accounts AS (
    SELECT * FROM (
        SELECT holder, bank_id, account_number FROM account_rows
        UNION SELECT sender, from_bank, account FROM normal_rows
        UNION SELECT receiver, to_bank, account_4 FROM normal_rows
    ) WHERE holder IS NOT NULL
)
