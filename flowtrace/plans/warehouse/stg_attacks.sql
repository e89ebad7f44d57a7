-- Leaves out the hashed id.
SELECT DISTINCT risk_type, attack_n, pattern_name, attack_details, 'small' AS dataset_size FROM entries
