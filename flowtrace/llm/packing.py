"""Pack documents into training sequences using bounded-space best fit (Csirik and Johnson, 2001).

Each task tokenizes and packs its own partition, so neither text nor tokens are shuffled. The cost is
about one partially filled sequence per partition.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    struct,
)

from flowtrace.llm import arrays
from flowtrace.llm.frames import prepare_for_udfs, sanitised_text
from flowtrace.llm.tokenizing import Encoder, Vocabulary, get_encoder

SEQUENCE_TOKENS = 4096
MAX_OPEN_SEQUENCES = 1024


class OpenBins:
    """Best-fit bin packing state with at most ``max_open`` open bins.

    Bit ``n`` of the bitset is set if an open bin has exactly ``n`` free slots. The best fit for an
    item is the lowest set bit at or above its size, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, max_open: int) -> None:
        self.capacity, self.max_open = capacity, max_open
        self.opened = self.open = 0
        self._bitset = 0
        self._by_free_space: dict[int, deque[int]] = defaultdict(deque)

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to the best-fit bin, breaking ties in FIFO order. Return the bin id and the item's offset."""
        if candidate_bits := self._bitset >> size:
            free_space = size + _lowest_set_bit(candidate_bits)
            bin_id = self._take(free_space)
        else:
            if self.open == self.max_open and size < self.capacity:
                self._take(_lowest_set_bit(self._bitset))
            bin_id, free_space = self.opened, self.capacity
            self.opened += 1
        if free_space > size:
            self._by_free_space[free_space - size].append(bin_id)
            self._bitset |= 1 << (free_space - size)
            self.open += 1
        return bin_id, self.capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._by_free_space[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self.open -= 1
        return bins.popleft()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
    max_open_sequences: int = MAX_OPEN_SEQUENCES,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per document piece.

    Each document is encoded as its token ids followed by ``eos_id``. Only documents longer than a
    sequence are split, into full-length pieces and a remainder. The output columns are ``doc_id``,
    ``piece`` (zero-based), ``start`` and ``length`` within the document, ``ids`` (little-endian
    uint32), ``sequence_id`` and ``offset``.

    A null or empty text yields one piece containing ``eos_id``. Rows with null or duplicate ids are
    packed normally. Partitions are sorted first, so packing is deterministic across task retries.
    """
    if capacity < 1 or max_open_sequences < 1:
        raise ValueError("capacity and open_sequences must be positive")
    broadcast_vocab = prepare_for_udfs(docs).sparkSession.sparkContext.broadcast(
        vocabulary
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, max_open_sequences)
        base_id = TaskContext.get().partitionId() << 32
        pieces = (
            _split_into_pieces(
                batch, get_encoder(broadcast_vocab.value), eos_id, capacity
            )
            for batch in batches
        )
        for sorted_batch in _sort_longest_first(pieces, capacity * max_open_sequences):
            bin_ids, offsets = np.array(
                [bins.place(size) for size in sorted_batch["length"].to_pylist()]
            ).T
            yield sorted_batch.append_column(
                "sequence_id", pa.array(base_id + bin_ids)
            ).append_column("offset", pa.array(offsets))

    texts_df = docs.select(
        "doc_id", sanitised_text().alias("text")
    ).sortWithinPartitions("doc_id", "text")
    piece_schema = (
        "piece int, start long, length long, ids binary, sequence_id long, offset long"
    )
    return texts_df.mapInArrow(
        pack_partition,
        f"doc_id {texts_df.schema[0].dataType.simpleString()}, {piece_schema}",
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``: concatenated ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _split_into_pieces(
    batch: pa.RecordBatch, encoder: Encoder, eos_id: int, capacity: int
) -> pa.RecordBatch:
    ids, offsets = encoder.encode(batch["text"])
    ids = np.insert(ids, offsets[1:], eos_id)
    sizes = np.diff(offsets) + 1
    counts = -(-sizes // capacity)
    doc_indices = np.repeat(np.arange(len(sizes)), counts)
    piece_indices = arrays.concat_ranges(np.zeros_like(counts), counts)
    lengths = np.minimum(sizes[doc_indices] - piece_indices * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": arrays.binary_array(ids, 4 * arrays.lengths_to_offsets(lengths)),
        }
    )


def _sort_longest_first(
    pieces: Iterable[pa.RecordBatch], buffer_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Sort pieces by descending length in buffers of about ``buffer_tokens`` tokens, so short pieces fill the gaps."""

    def concat_and_sort(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        return pa.concat_batches(batches).sort_by([("length", "descending")])

    buffer, token_count = [], 0
    for batch in filter(len, pieces):
        buffer.append(batch)
        token_count += batch["length"].to_numpy().sum()
        if token_count >= buffer_tokens:
            yield concat_and_sort(buffer)
            buffer, token_count = [], 0
    if buffer:
        yield concat_and_sort(buffer)
