WITH exchanges AS (
    SELECT *, median(rate) OVER (PARTITION BY week_start, payment_currency, receiving_currency) AS median_rate
    FROM (
        SELECT *, date_trunc('week', txn_time)::DATE AS week_start, amount_received / amount_paid AS rate FROM payments
    )
    WHERE txn_time IS NOT NULL AND payment_currency <> receiving_currency AND amount_paid > 0 AND amount_received > 0
)
SELECT week_start, payment_currency, receiving_currency, count(*) AS payments, median_rate,
    count(*) FILTER (abs(rate - median_rate) > 0.1 * median_rate) AS off_market,
    count(*) FILTER (abs(rate - median_rate) > 0.1 * median_rate AND flagged) AS off_market_flagged
FROM exchanges GROUP BY week_start, payment_currency, receiving_currency, median_rate
