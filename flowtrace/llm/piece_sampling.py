"""SentencePiece encoding with sampled segmentations, and lossless decoding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    lit,
    regexp_replace,
    split,
    transform,
    unhex,
    xxhash64,
)

from flowtrace.llm import arrays
from flowtrace.llm.frames import prepare_for_udfs, sanitised_text
from flowtrace.llm.piece_lattice import Lattice, PieceModel

ALPHA = 0.5


def sample_pieces(
    docs: DataFrame,
    model: PieceModel,
    seed: int = 0,
    alpha: float = ALPHA,
    key_col: str = "doc_id",
) -> DataFrame:
    """Add ``piece_ids``: a segmentation of the text, sampled in proportion to its probability raised to ``alpha``.

    The sample depends only on the text, the ``key_col`` value and ``seed`` (e.g. an epoch number), so it is
    deterministic across partitionings and task retries. Duplicate rows get identical samples, and null keys
    are treated like any other. Null and empty texts yield no pieces; long texts are not truncated.
    """
    broadcast_model = prepare_for_udfs(docs).sparkSession.sparkContext.broadcast(model)

    def sample(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        return sample_texts(broadcast_model.value, texts, seeds.to_numpy(), alpha)

    return docs.withColumn(
        "piece_ids",
        arrow_udf(sample, "array<int>")(sanitised_text(), xxhash64(key_col, lit(seed))),
    )


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode piece ids to text. Control ids decode to an empty string, and out-of-range ids raise an error."""
    hex_pieces = split(lit(",".join(piece.hex() for piece in model.pieces)), ",")
    text_bytes = unhex(
        array_join(transform(ids, lambda piece_id: hex_pieces[piece_id]), "")
    )
    return regexp_replace(text_bytes.cast("string"), r"\A ", "")


def sample_texts(
    model: PieceModel, texts: pa.Array, seeds: np.ndarray, alpha: float
) -> pa.Array:
    """Sample piece ids for each text.

    Texts are split at boundaries that no piece can span, and the forward pass runs once per distinct segment.
    """
    data, offsets = arrays.flatten_bytes(texts)
    # Prepend a space to the first word, matching SentencePiece's dummy prefix.
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], ord(" "))
    offsets = offsets + arrays.lengths_to_offsets(non_empty)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~model.may_join[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    distinct_segments, segment_indices = arrays.dictionary_encode_segments(
        data, bounds[:-1]
    )

    ends = bounds[1:]
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(bounds, offsets))
    )
    rng_states = (
        arrays.mix64(seeds.view(np.uint64))[text_indices]
        + (ends - offsets[text_indices]).view(np.uint64) * arrays.GOLDEN_GAMMA
    )
    sampled_ids = Lattice(model, distinct_segments, alpha).sample(
        segment_indices, ends, rng_states
    )
    last_byte_positions = np.flatnonzero(sampled_ids >= 0)
    return arrays.list_array(
        sampled_ids[last_byte_positions], np.searchsorted(last_byte_positions, offsets)
    )
