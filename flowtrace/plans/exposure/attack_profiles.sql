WITH pairs AS (SELECT DISTINCT attack, sender, receiver FROM entries WHERE sender <> receiver),
members AS (
    SELECT attack, holder, count(*) FILTER (holder = sender) AS fan_out, count(*) FILTER (holder = receiver) AS fan_in
    FROM (SELECT *, unnest([sender, receiver]) AS holder FROM pairs) GROUP BY ALL
), courses AS (
    SELECT attack, risk_type, attack_n, pattern_name, count(*) AS entry_count, min(txn_time) AS first_time,
        date_diff('minute', min(txn_time), max(txn_time)) AS duration_minutes
    FROM entries GROUP BY ALL
)
SELECT risk_type, attack_n, pattern_name, entry_count, coalesce(sum(fan_out), 0)::BIGINT AS link_count,
    count(holder) AS account_count, count(DISTINCT bank_id) AS bank_count,
    count(*) FILTER (fan_in = 0) AS source_count, count(*) FILTER (fan_out = 0) AS sink_count,
    coalesce(max(fan_out), 0) AS max_fan_out, coalesce(max(fan_in), 0) AS max_fan_in, first_time, duration_minutes
FROM courses LEFT JOIN members USING (attack) LEFT JOIN accounts USING (holder) GROUP BY ALL
