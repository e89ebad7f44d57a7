"""Shared test helpers for building synthetic inputs and comparing results."""
