SELECT delivery_id, file_name, line_no, line_text, fault AS reason
FROM judged WHERE origin <> 'log' AND fault IS NOT NULL
