WITH RECURSIVE hops AS MATERIALIZED (
    SELECT DISTINCT from_bank || ':' || account AS payer, to_bank || ':' || account_4 AS payee, txn_time FROM transfers
), trips AS (
    SELECT [payer] AS stops, payee AS here, txn_time AS departure, txn_time AS arrival FROM hops
    UNION ALL
    SELECT stops || [payer], payee, departure, txn_time FROM trips JOIN hops ON payer = here
    WHERE len(stops) < 4 AND NOT list_contains(stops, here)
        AND txn_time > arrival AND txn_time <= departure + INTERVAL 168 HOURS
)
SELECT array_to_string(stops, '>') AS route, len(stops) AS hops, min(departure) AS first_time
FROM trips WHERE here = stops[1] GROUP BY ALL
