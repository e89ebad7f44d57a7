"""Trace laundered money through payment ledgers with Spark."""

__version__ = "0.1.0"
