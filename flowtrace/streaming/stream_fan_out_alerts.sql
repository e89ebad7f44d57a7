SELECT window_start, from_bank AS bank_id, account AS account_number,
    count(DISTINCT receiver) AS receivers, count(*) AS event_count
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOURS, txn_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM feed_events WHERE on_time AND sender <> receiver
)
GROUP BY ALL HAVING receivers >= 4
