WITH held AS (
    SELECT delivery_id, count(line_no) AS line_count, sum(length(line_text)) AS char_count
    FROM landed LEFT JOIN delivery_lines USING (delivery_id) GROUP BY ALL
)
SELECT delivery_id, file_name,
    CASE WHEN line_count IS NOT NULL THEN 'landed'
        WHEN contains(file_name, 'Small') THEN 'skipped' ELSE 'not_chosen' END
        AS outcome,
    coalesce(line_count, 0) AS line_count, coalesce(char_count, 0)::BIGINT AS char_count
FROM deliveries LEFT JOIN held USING (delivery_id)
