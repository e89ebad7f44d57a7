WITH holdings AS (SELECT DISTINCT entity_id, holder FROM masters),
involved AS (
    SELECT entity_id, payment_no, flagged, count(*) AS ends
    FROM (SELECT *, unnest([sender, receiver]) AS holder FROM payments) JOIN holdings USING (holder) GROUP BY ALL
), entities AS (
    SELECT entity_id, min(entity_name) AS entity_name, count(DISTINCT holder) AS account_count,
        count(DISTINCT bank_id) AS bank_count
    FROM masters WHERE entity_id IS NOT NULL AND holder IS NOT NULL GROUP BY ALL
)
SELECT entities.*, count(payment_no) AS payments, count(*) FILTER (ends = 2) AS internal_payments,
    count(*) FILTER (flagged) AS flagged_payments
FROM entities LEFT JOIN involved USING (entity_id) GROUP BY ALL
