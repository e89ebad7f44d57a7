SELECT risk_type, line_no,
    f[1] AS timestamp_text, f[2] AS from_bank, f[3] AS account, f[4] AS to_bank, f[5] AS account_4,
    f[6] AS amount_received, f[7] AS receiving_currency, f[8] AS amount_paid, f[9] AS payment_currency,
    f[10] AS payment_format, f[11] AS is_laundering, len(f) AS field_count, attack_n, pattern_name, attack_details
FROM (SELECT *, [nullif(field, '') FOR field IN fields] AS f FROM block_lines)
