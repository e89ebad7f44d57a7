"""Batch jobs.

A job is a function that takes a SparkSession and a data folder and returns a DataFrame. Jobs that write
output take an optional ``out_dir``, which defaults to a new scratch folder. Each job is defined next to
its underlying DataFrame transformation, which can be reused with data from other sources.
"""
