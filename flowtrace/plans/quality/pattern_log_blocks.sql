WITH contents AS (
    SELECT risk_type, attack_n, count(*) - count(fault) AS entry_count, count(fault) AS malformed_count
    FROM judged WHERE origin = 'log' GROUP BY ALL
), closings AS (
    SELECT risk_type, attack_n, min(line_no) AS end_line_no FROM log_lines WHERE marker = 'end' GROUP BY ALL
)
SELECT risk_type, attack_n, begin_line_no, pattern_name, attack_details,
    coalesce(entry_count, 0) AS entry_count, coalesce(malformed_count, 0) AS malformed_count,
    CASE WHEN end_line_no IS NOT NULL THEN 'end'
        WHEN attack_n < max(attack_n) OVER (PARTITION BY risk_type) THEN 'begin' ELSE 'eof' END AS closed_by,
    (SELECT count(*) FROM log_lines l
        WHERE l.risk_type = blocks.risk_type AND l.attack_n = blocks.attack_n AND l.line_no > end_line_no
    ) AS stray_count
FROM blocks LEFT JOIN contents USING (risk_type, attack_n) LEFT JOIN closings USING (risk_type, attack_n)
