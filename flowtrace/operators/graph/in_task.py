"""Executor-side steps of the graph algorithms, each operating on the rows of one partition.

The module is pickled by value with the tasks, so executors do not need flowtrace installed.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_KEY = ("graph", "slice", "piece")
_ROWS_PER_BATCH = 10_000


def label_connected(
    batches: Iterator[pa.RecordBatch], most: int
) -> Iterator[pa.RecordBatch]:
    """Label connected components by their minimum-``priority`` node, within each chunk of about ``most`` edges."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > most:
            yield _compute_labels(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _compute_labels(pa.concat_batches(buffer))


def _compute_labels(edges: pa.RecordBatch) -> pa.RecordBatch:
    # Encode with Arrow, which compares full values. Pandas would truncate strings at the first NUL character.
    endpoints = pa.concat_arrays([edges["src"], edges["dst"]]).dictionary_encode()
    nodes = endpoints.dictionary
    node_ids = endpoints.indices.to_numpy()
    priority = np.empty(len(nodes), np.int64)
    priority[node_ids] = np.concatenate([edges["src_priority"], edges["dst_priority"]])
    by_priority = np.argsort(priority)
    rank = np.argsort(by_priority)

    parent, (src, dst) = np.arange(len(nodes)), np.split(rank[node_ids], 2)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]

    root_ids = by_priority[parent[rank]]
    return pa.record_batch(
        {"node": nodes, "label": nodes.take(root_ids), "priority": priority[root_ids]}
    )


def sweep_slices(
    batches: Iterator[pa.RecordBatch], move: Callable, fold: Callable
) -> Iterator[pa.RecordBatch]:
    """For each ``PIECE_KEY`` group, emit its edges with ``gives`` populated, then the resulting node values.

    A row with a null ``src`` holds a partial node value: either input from earlier slices or output for later ones.
    """
    if (first_batch := next(batches, None)) is None:
        return
    rows = (row for batch in chain([first_batch], batches) for row in batch.to_pylist())
    results = (
        row
        for key, group in groupby(rows, itemgetter(*PIECE_KEY))
        for row in _sweep(key, group, move, fold)
    )
    while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, first_batch.schema)


def _sweep(
    group_key: tuple, rows: Iterator[dict], move: Callable, fold: Callable
) -> Iterator[dict]:
    time, values, pending = None, defaultdict(int), {}
    for row in rows:
        if row["time"] != time:
            for node, message in pending.items():
                values[node] = fold(values[node], message)
            time, pending = row["time"], defaultdict(int)
        if row["src"] is not None:
            sent, deducted = move(row, values[row["src"]])
            values[row["src"]] -= deducted
            row["gives"] = str(sent)
            yield row
        pending[row["dst"]] = fold(pending[row["dst"]], int(row["gives"]))
    for sent_at, messages in ((time - 1, values), (time, pending)):
        for node, message in filter(itemgetter(1), messages.items()):
            yield dict(
                zip(PIECE_KEY, group_key, strict=True),
                dst=node,
                time=sent_at,
                gives=str(message),
            )


def go_one_deeper(edge: dict[str, Any], depth: int) -> tuple[int, int]:
    return depth + 1, 0


def pass_money_on(transfer: dict[str, Any], held: int) -> tuple[int, int]:
    paid = int(transfer["paid"])
    received = int(transfer["received"])
    deducted = min(paid, held)
    return received if transfer["from_lead"] else received * deducted // paid, deducted
