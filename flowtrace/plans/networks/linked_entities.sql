WITH RECURSIVE holdings AS MATERIALIZED (
    SELECT DISTINCT entity_id, holder FROM masters WHERE entity_id IS NOT NULL AND holder IS NOT NULL
), joined AS (
    SELECT entity_id, entity_id AS other FROM holdings
    UNION
    SELECT joined.entity_id, b.entity_id
    FROM joined JOIN holdings a ON a.entity_id = other JOIN holdings b USING (holder)
)
SELECT joined.entity_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_entities,
    count(DISTINCT holder) AS cluster_accounts
FROM joined JOIN holdings ON holdings.entity_id = other GROUP BY ALL
