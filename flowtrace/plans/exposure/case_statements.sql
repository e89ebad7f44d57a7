WITH covered AS (
    SELECT case_id, payment_no, if(count(DISTINCT side) = 2, 'internal', min(side)) AS direction
    FROM (SELECT *, unnest([sender, receiver]) AS holder, unnest(['out', 'in']) AS side FROM payments)
    JOIN leads USING (holder) WHERE follow_from IS NULL OR txn_time >= follow_from GROUP BY ALL
)
SELECT case_id, direction, risk_type, txn_time, from_bank, account, to_bank, account_4,
    amount_paid, payment_currency, is_laundering
FROM covered JOIN payments USING (payment_no)
