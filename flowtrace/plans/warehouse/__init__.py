"""The six published tables, from raw files to the report that the dashboard reads."""
