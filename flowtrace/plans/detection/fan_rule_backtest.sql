WITH fanned AS (
    SELECT flagged, payment_no IN (SELECT payment_no FROM orphans) AS orphan, greatest(
        count(DISTINCT receiver) OVER (PARTITION BY sender, txn_time::DATE),
        count(DISTINCT sender) OVER (PARTITION BY receiver, txn_time::DATE)) AS fan
    FROM transfers
)
SELECT threshold, count(fan) AS alerts, count(*) FILTER (flagged) AS true_alerts,
    count(*) FILTER (orphan) AS orphan_alerts,
    (SELECT count(*) FROM fanned WHERE orphan) - orphan_alerts AS missed_orphans,
    true_alerts / nullif(alerts, 0) AS alert_precision,
    true_alerts / nullif((SELECT count(*) FROM fanned WHERE flagged), 0) AS alert_recall
FROM range(1, 21) thresholds (threshold) LEFT JOIN fanned ON fan >= threshold GROUP BY threshold
