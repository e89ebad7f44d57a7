"""Graph algorithms over a DataFrame of edges with the columns ``src`` and ``dst``.

Each iteration checkpoints to shared storage to truncate lineage, so a lost executor costs at most one iteration.
"""
