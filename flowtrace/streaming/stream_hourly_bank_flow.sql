SELECT date_trunc('hour', txn_time) AS hour_start, from_bank, payment_currency, count(*) AS event_count,
    count(*) FILTER (flagged) AS flagged_count, coalesce(sum(paid), 0)::DOUBLE AS total_paid
FROM feed_events WHERE on_time GROUP BY ALL
