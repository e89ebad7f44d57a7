WITH paused AS (
    SELECT *, txn_time > lag(txn_time) OVER (PARTITION BY sender ORDER BY txn_time) + INTERVAL 60 MINUTES AS pause
    FROM feed_events WHERE on_time AND sender IS NOT NULL
)
SELECT from_bank AS bank_id, account AS account_number, min(txn_time) AS first_time, max(txn_time) AS last_time,
    count(*) AS event_count, count(*) FILTER (flagged) AS flagged_count
FROM (SELECT *, count(*) FILTER (pause) OVER (PARTITION BY sender ORDER BY txn_time) AS burst FROM paused)
GROUP BY from_bank, account, burst
