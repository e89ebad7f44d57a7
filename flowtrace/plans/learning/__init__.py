"""Spark ML models trained on the laundering labels and pattern logs."""
