SELECT * EXCLUDE (turn) FROM account_records
