"""Queries for the investigators' dashboard.

Functions that take ``report`` accept report rows from either source: computed from raw data
(``load_report_rows``) or read from the published table (``read_report``).
"""
