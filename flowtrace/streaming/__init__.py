"""Streaming jobs that incrementally update tables from the live feed or the pattern logs.

Each job takes a session, a data directory, an optional ``out_dir`` and a ``TriggerConfig``, and returns its
table once it has caught up. When restarted with the same ``out_dir``, it resumes from its checkpoint.

Windowed aggregations use Spark's state store, bounded by a watermark. Jobs that deduplicate arbitrarily
late messages, or look up past events, store their event history in a table partitioned by day.
"""
