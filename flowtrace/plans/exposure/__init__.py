"""Laundering exposure metrics for attacks, accounts, owners, banks and cases."""
