SELECT risk_type, attack_n, pattern_name, attack_details, count(*) AS entry_count, max(line_no) AS last_line_no,
    max(line_no) > max(last_marker) AS is_open
FROM entries
JOIN (SELECT risk_type, max(line_no) AS last_marker FROM log_lines WHERE marker IS NOT NULL GROUP BY ALL)
    USING (risk_type)
GROUP BY ALL
