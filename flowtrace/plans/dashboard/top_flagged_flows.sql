SELECT payment_currency,
    row_number() OVER (PARTITION BY payment_currency ORDER BY sum(paid) DESC, from_bank, account, to_bank, account_4)
        AS flow_rank,
    from_bank, account, to_bank, account_4, count(*) AS payments, sum(paid)::DOUBLE AS total_paid
FROM payments WHERE flagged AND sender <> receiver AND paid IS NOT NULL AND payment_currency IS NOT NULL
GROUP BY payment_currency, from_bank, account, to_bank, account_4 QUALIFY flow_rank <= 100
