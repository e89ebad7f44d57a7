SELECT arrived_at::DATE AS arrival_date, risk_type, count(*) AS messages, count(*) FILTER (delay IS NULL) AS untimed,
    count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay > 24 * 3600) AS late,
    count(*) FILTER (on_time) AS on_time, floor(max(delay))::BIGINT AS max_delay_seconds
FROM (SELECT *, (epoch_us(arrived_at) - epoch_us(txn_time)) / 1e6 AS delay FROM messages) GROUP BY ALL
