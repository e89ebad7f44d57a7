"""Domain model shared by all jobs: payments, transfers, links, log entries, attacks and report rows."""
