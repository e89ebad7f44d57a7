SELECT risk_type, txn_time, from_bank, account, to_bank, account_4, amount_paid, payment_currency,
    attack_n, pattern_name, attack_n IS NULL AS is_orphan
FROM feed_events LEFT JOIN (
    SELECT risk_type, identity, min(attack_n) AS attack_n, arg_min(pattern_name, attack_n) AS pattern_name
    FROM entries GROUP BY ALL
) USING (risk_type, identity)
WHERE flagged
