WITH winners AS (
    SELECT * FROM typology_notes WHERE pattern_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pattern_name ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1
), names AS (SELECT pattern_name FROM entries UNION SELECT pattern_name FROM winners)
SELECT pattern_name, pattern_description, edit_id,
    pattern_name IN (SELECT pattern_name FROM entries) AS in_logs,
    (SELECT count(*) FROM report_rows r WHERE r.pattern_name = names.pattern_name) AS report_rows
FROM names LEFT JOIN winners USING (pattern_name)
