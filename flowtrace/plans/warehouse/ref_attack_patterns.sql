SELECT DISTINCT pattern_name, NULL::VARCHAR AS pattern_description FROM entries
