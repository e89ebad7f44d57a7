SELECT risk_type, line_no, attack_n, pattern_name, CASE
    WHEN risk_type || identity IN (SELECT risk_type || identity FROM normal_rows WHERE origin = 'ledger')
        THEN 'lost_to_copy'
    WHEN identity IN (SELECT identity FROM normal_rows WHERE origin = 'ledger') THEN 'other_group_only'
    ELSE 'not_in_ledger' END AS reason
FROM entries ANTI JOIN payments USING (risk_type, identity)
