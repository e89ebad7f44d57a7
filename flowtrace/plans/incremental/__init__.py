"""Incremental updates to stored tables from incoming files and manual edits, without a full rebuild.

A file's rows and its processed marker are committed atomically, so a job can be interrupted at any point
and restarted in the same directory.
"""
