WITH sized AS (SELECT *, count(*) OVER (PARTITION BY attack) AS size FROM attack_accounts)
SELECT a.risk_type AS risk_type_a, a.attack_n AS attack_n_a, b.risk_type AS risk_type_b, b.attack_n AS attack_n_b,
    count(*) AS shared_accounts, count(*) / (max(a.size + b.size) - count(*)) AS overlap,
    a.pattern_name = b.pattern_name AS same_typology
FROM sized a JOIN sized b USING (holder) WHERE (a.risk_type, a.attack_n) < (b.risk_type, b.attack_n) GROUP BY ALL
