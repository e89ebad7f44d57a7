SELECT raw.*, risk_type, count(*) OVER same_id AS sharing,
    if(count(DISTINCT (timestamp_text, from_bank, account, to_bank, account_4, amount_paid)) OVER same_id = 1,
        'respelled', 'collision') AS kind
FROM payments WINDOW same_id AS (PARTITION BY identity) QUALIFY sharing > 1
