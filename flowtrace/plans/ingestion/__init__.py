"""File ingestion: land delivered files, parse them into typed tables and quarantine invalid records."""
