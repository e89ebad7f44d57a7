SELECT raw.*, risk_type, entry_count, len(attack_ns) AS attack_count, attack_ns, pattern_names
FROM (
    SELECT raw, risk_type, count(attack) AS entry_count, list_sort(list_distinct(list(attack_n))) AS attack_ns,
        list_sort(list_distinct(list(pattern_name))) AS pattern_names
    FROM report_rows GROUP BY ALL
)
