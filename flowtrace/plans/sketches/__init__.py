"""Approximate queries using bounded-size sketches, for cases where an exact result needs too costly a shuffle."""
