WITH winners AS (
    SELECT * FROM account_rows WHERE origin = 'account file' AND holder IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY risk_type, holder ORDER BY turn DESC, line_no DESC) = 1
)
SELECT risk_type, bank_id, account_number, bank_name, entity_id, entity_name, change_kind, delivery_id
FROM (
    SELECT *, 'kept' AS change_kind FROM masters ANTI JOIN winners USING (risk_type, holder)
    UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN masters USING (risk_type, holder)
    UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN masters USING (risk_type, holder)
)
