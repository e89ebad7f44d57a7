"""Data quality checks and row reconciliation from source to report."""
