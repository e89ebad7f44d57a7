"""Near-duplicate document clustering with Order MinHash and banded alignment.

Two texts share an edge if enough of their sketches match and their lower-cased words align with the
required edit similarity. Clusters (classes) are the connected components of that graph, computed
without enumerating every edge:

1. Deduplicate exact copies.
2. Align each text with the *leader* (lowest node id) of each of its buckets (texts that share a sketch).
   This merges a group of near-duplicates of any size with one or two alignments per member.
3. Group buckets with the same leader into a *block* (the ``crowd`` column). Blocks that still contain
   several clusters are searched, in tiles, for cross-cluster candidate pairs. Every pair is verified,
   except that a tile skips pairs whose clusters it has already merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
)

from flowtrace.llm import arrays
from flowtrace.llm.frames import prepare_for_udfs, unique_column_name, sanitised_text
from flowtrace.llm.order_minhash import (
    BAG_BITS,
    OrderMinHash,
    edit_distance_lower_bound,
    split_lowercase_words,
)
from flowtrace.operators.graph.components import component_labels
from flowtrace.operators.graph.edges import resolve_labels
from flowtrace.operators.joins import lookup
from flowtrace.operators.materialise import materialise_with_count, stored
from flowtrace.session import get_shuffle_partitions

# Approximate number of texts, or words, on each side of a tile.
TILE_TEXTS, TILE_WORDS = 512, 500_000
_STRIPE_ROWS = 64
# A text is aligned directly with any leader of at least this fraction of its buckets. The tiles cover other candidates.
_LEADER_SHARE = 1 / 8
_ENTRY_TYPE = pa.struct(
    {
        "group": pa.int64(),
        "node": pa.int64(),
        "label": pa.int64(),
        "partners": pa.list_(pa.int64()),
    }
)
_LINK_TYPE = pa.struct({"src": pa.int64(), "dst": pa.int64()})


def near_duplicate_classes(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return a row per document with ``doc_id``, ``class_id`` (the lowest id in its cluster) and ``class_size``.

    Null, empty and blank texts form one cluster. Texts of any length, even those shorter than a
    k-mer, are sketched and aligned in full. Duplicate rows count as exact copies. A cluster in
    which every id is null has a null ``class_id``.
    """
    members = stored(_cluster_documents(docs, method))
    clusters = members.groupBy("label").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")
    )
    return lookup(members, clusters, ["label"]).select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep exactly one row per cluster, with all its columns: the one with the lowest id, nulls last.

    Ties between rows with the same id are broken by content, so the result is deterministic.
    """
    key_col = unique_column_name(docs, "_identity")
    rank_col = unique_column_name(docs, "_rank")
    sort_key = struct(isnull("doc_id"), "doc_id", "digest")
    canonical = (
        _cluster_documents(docs, method)
        .groupBy("label")
        .agg(min_by(_identity(col("digest")), sort_key).alias(key_col))
    )
    dedup_window = Window.partitionBy(key_col).orderBy(
        xxhash64(to_json(struct(docs.drop("text")["*"])))
    )
    ranked = docs.withColumn(key_col, _identity(_text_digest())).withColumn(
        rank_col, row_number().over(dedup_window)
    )
    return (
        ranked.filter(col(rank_col) == 1)
        .join(stored(canonical.select(key_col)), key_col, "left_semi")
        .drop(key_col, rank_col)
    )


def _text_digest() -> Column:
    return unhex(substring(sha2(sanitised_text(), 256), 1, 32))


def _identity(digest: Column) -> Column:
    return struct(xxhash64("doc_id").alias("id_hash"), digest.alias("digest"))


def _cluster_documents(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return each document's ``doc_id``, text ``digest`` and cluster ``label``."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        return method.describe(texts)

    docs = prepare_for_udfs(docs).select(
        "doc_id", _text_digest().alias("digest"), sanitised_text().alias("text")
    )
    signature = arrow_udf(
        compute_signatures, "n_words long, sketches array<long>, bag binary"
    )("text")
    doc_signatures = docs.select(
        "digest",
        _identity(col("digest")).alias("identity"),
        signature.alias("description"),
    )
    signatures = stored(
        doc_signatures.dropDuplicates(["digest"]).select(
            monotonically_increasing_id().alias("node"),
            "digest",
            "identity",
            "description.*",
        )
    )
    text_df = docs.select(_identity(col("digest")).alias("identity"), "text")
    candidates = stored(
        signatures.drop("digest", "sketches").join(
            _shared_buckets(signatures, method), "node"
        )
    )
    text_df = stored(
        text_df.join(candidates, "identity")
        .select("node", "text")
        .dropDuplicates(["node"])
    )

    def find_components(entries: DataFrame) -> DataFrame:
        return component_labels(
            *materialise_with_count(_links(entries, text_df, method), stored)
        )

    leader_labels = find_components(_leader_groups(candidates, method))
    merged_labels = find_components(
        _tile_groups(_with_labels(candidates, leader_labels), method)
    )
    nodes = _with_labels(signatures.select("node", "digest"), leader_labels).selectExpr(
        "digest AS node", "label"
    )
    return lookup(
        docs.select("doc_id", "digest"),
        resolve_labels([nodes, merged_labels]).toDF("digest", "label"),
        ["digest"],
    )


def _shared_buckets(signatures: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the shared ``buckets``, smallest first, of each text that could be in a candidate pair.

    Later stages identify a bucket by its ``sketch`` and ``leader``, so the sketch hashes are not shuffled again.
    """
    entries = signatures.select(
        "node", posexplode("sketches").alias("sketch", "bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("leader")
    )
    shared = lookup(entries, stored(buckets.filter("size > 1")), ["bucket"], "inner")
    sorted_buckets = sort_array(collect_list(struct("size", "sketch", "leader"))).alias(
        "buckets"
    )
    return (
        shared.groupBy("node")
        .agg(sorted_buckets)
        .filter(size("buckets") >= method.min_agreeing)
    )


def _with_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return nodes.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )


def _links(entries: DataFrame, wording: DataFrame, method: OrderMinHash) -> DataFrame:
    """Align the candidate pairs in each ``group`` of entries, and return edges between the clusters to merge.

    An entry is a text (``node``) and its cluster (``label``). Entries with null ``partners`` are buffered in
    memory. The rest are streamed and aligned with the buffered entries listed in their ``partners``.
    """
    partitioned = entries.join(wording, "node").repartition(
        get_shuffle_partitions(entries.sparkSession), "group"
    )
    sorted_entries = partitioned.sortWithinPartitions(
        "group", isnotnull("partners"), "node"
    )
    return sorted_entries.mapInArrow(
        partial(_align_groups, method=method), "src long, dst long"
    )


def _leader_groups(candidates: DataFrame, method: OrderMinHash) -> DataFrame:
    def is_candidate(leader: Column) -> Column:
        n_matches = size("leaders") - size(array_remove("leaders", leader))
        return (leader != col("node")) & (
            n_matches >= max(method.min_agreeing, _LEADER_SHARE * method.sketches)
        )

    node_leaders = candidates.selectExpr("node", "buckets.leader AS leaders")
    pairs = node_leaders.select(
        "node",
        explode(F.filter(array_distinct("leaders"), is_candidate)).alias("leader"),
    )
    group = xxhash64("leader", expr(f"node DIV {TILE_TEXTS}")).alias("group")
    entries = pairs.select(
        group, expr("stack(2, leader, NULL, node, array(leader)) AS (node, partners)")
    )
    return entries.distinct().withColumn("label", col("node"))


def _tile_groups(candidates: DataFrame, method: OrderMinHash) -> DataFrame:
    """Build the ``_links`` entries that cover all cross-cluster candidate pairs, using signatures only.

    Prefix filtering skips each text's ``min_agreeing - 1`` largest buckets, which is where boilerplate collides.
    No pair is lost: candidates share ``min_agreeing`` buckets, and neither text skips the smallest of those.
    Near-duplicates share most of their buckets, but those have few leaders, so a text is shuffled to a few
    blocks rather than to every bucket. Members of a block's ``main`` cluster are never compared with each other.
    """
    prefix_leaders = F.slice(
        "buckets.leader", 1, size("buckets") - method.min_agreeing + 1
    )
    sketches = col("buckets.sketch").cast("array<smallint>").alias("sketch")
    signatures = candidates.select(
        "node", "label", "n_words", "bag", sketches, "buckets.leader"
    )
    entries = candidates.select(
        "node",
        "label",
        "n_words",
        explode(array_distinct(prefix_leaders)).alias("crowd"),
    )
    mixed_blocks = stored(
        entries.groupBy("crowd", "label")
        .agg(F.sum(greatest("n_words", lit(TILE_WORDS // TILE_TEXTS))).alias("words"))
        .groupBy("crowd")
        .agg(
            max_by("label", struct("words", "label")).alias("main"),
            ceil((F.sum("words") - F.max("words")) / TILE_WORDS).alias("rows"),
            ceil(F.sum("words") / TILE_WORDS).alias("columns"),
        )
        .filter("rows > 0")
    )

    node_blocks = (
        entries.join(mixed_blocks, "crowd")
        .groupBy("node")
        .agg(collect_list(struct(*mixed_blocks.columns)))
    )
    members = node_blocks.toDF("node", "places").join(
        signatures.select("node", struct("*").alias("member")), "node"
    )
    tiles = _build_tiles(members.select("member", inline("places")))
    schema = "group long, node long, label long, partners array<long>"
    return tiles.mapInArrow(partial(_search_tiles, method=method), schema)


def _build_tiles(members: DataFrame) -> DataFrame:
    """Partition each block into a grid of ``rows`` by ``columns`` tiles, and collect the members on both sides of each.

    Every member is replicated to all tiles of one column. Those outside the main cluster also go to all tiles of one row.
    """
    replica = col("seat")
    rows = col("rows")
    columns = col("columns")
    member = col("member")
    assigned_row, assigned_column = (
        pmod(xxhash64("member.node"), count) for count in (rows, columns)
    )
    outside_main = member["label"] != col("main")
    row = when(replica < rows, replica).otherwise(assigned_row)
    column = (assigned_column + greatest(replica - rows + 1, lit(0))) % columns
    tile = struct(xxhash64("crowd", row, column).alias("group"), "crowd", "main").alias(
        "tile"
    )
    last_replica = rows - 1 + when(outside_main, columns - 1).otherwise(0)
    return (
        members.withColumn("seat", explode(sequence(lit(0), last_replica)))
        .select(
            tile,
            member,
            (outside_main & (row == assigned_row)).alias("is_row"),
            (replica < rows).alias("is_column"),
        )
        .repartition(get_shuffle_partitions(members.sparkSession), "tile")
        .groupBy("tile")
        .agg(
            collect_list(when(col("is_row"), member)).alias("rows"),
            collect_list(when(col("is_column"), member)).alias("columns"),
        )
        .filter("size(rows) > 0 AND size(columns) > 0")
    )


@dataclass(frozen=True)
class _TextSignatures:
    """Signatures for a batch of texts, one row per text, without the content. A text in a singleton bucket is its leader."""

    node: np.ndarray
    label: np.ndarray
    n_words: np.ndarray
    leaders: np.ndarray
    bag: np.ndarray
    searched: np.ndarray

    @classmethod
    def per_list(
        cls, member_lists: pa.Array, method: OrderMinHash
    ) -> Iterator[_TextSignatures]:
        members, counts = arrays.flatten_lists(member_lists)
        sketches, lengths = arrays.flatten_lists(members.field("sketch"))
        shared_idx = np.repeat(np.arange(len(members)), lengths), sketches.to_numpy()
        leaders = np.repeat(
            members.field("node").to_numpy()[:, None], method.sketches, axis=1
        )
        leaders[shared_idx] = members.field("leader").flatten().to_numpy()
        searched = np.zeros(leaders.shape, bool)
        searched[shared_idx] = (
            arrays.concat_ranges(-lengths, lengths) <= -method.min_agreeing
        )
        signatures = cls(
            *(members.field(name).to_numpy() for name in ("node", "label", "n_words")),
            leaders,
            arrays.flatten_bytes(members.field("bag"))[0]
            .view(np.uint64)
            .reshape(-1, BAG_BITS // 64),
            searched,
        )
        return (
            signatures[end - count : end]
            for count, end in zip(counts, np.cumsum(counts), strict=True)
        )

    def __getitem__(self, index: slice) -> _TextSignatures:
        return _TextSignatures(
            *(getattr(self, field.name)[index] for field in fields(self))
        )

    def buckets_in(self, block_id: int) -> np.ndarray:
        """Return a bitmask of each text's searched buckets in the block: a row per 64 sketches and a column per text."""
        in_block = (self.leaders == block_id) & self.searched
        return (
            np.packbits(
                np.pad(in_block, ((0, 0), (0, -in_block.shape[1] % 64))), axis=1
            )
            .view(np.uint64)
            .T
        )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], method: OrderMinHash
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = (
            _TextSignatures.per_list(batch[side], method)
            for side in ("rows", "columns")
        )
        entries = []
        for tile, rows, columns in zip(batch["tile"].to_pylist(), *sides, strict=True):
            stripes = (
                rows[start : start + _STRIPE_ROWS]
                for start in range(0, len(rows.node), _STRIPE_ROWS)
            )
            mask = np.concatenate(
                [_candidate_mask(stripe, columns, tile, method) for stripe in stripes]
            )
            for row in np.flatnonzero(mask.any(axis=1)):
                entries.append((tile["group"], rows.node[row], rows.label[row], None))
            for column in np.flatnonzero(mask.any(axis=0)):
                partners = rows.node[mask[:, column]]
                entries.append(
                    (
                        tile["group"],
                        columns.node[column],
                        columns.label[column],
                        partners,
                    )
                )
        yield pa.RecordBatch.from_struct_array(pa.array(entries, _ENTRY_TYPE))


def _candidate_mask(
    rows: _TextSignatures, columns: _TextSignatures, tile: dict, method: OrderMinHash
) -> np.ndarray:
    """Return a row-by-column mask of the candidate pairs that pass the edit distance bound and belong to this tile.

    A pair occurs in every bucket that both texts search, and is assigned to the lowest leader among those. This
    concentrates a text's candidates in a few tiles, and its content is fetched only for these.
    """
    block_id = tile["crowd"]
    mask = np.zeros((len(rows.node), len(columns.node)), bool)
    for row_bits, column_bits in zip(
        rows.buckets_in(block_id), columns.buckets_in(block_id), strict=True
    ):
        mask |= row_bits[:, None] & column_bits != 0
    mask &= (columns.label == tile["main"]) | (rows.label[:, None] < columns.label)
    row, column = np.nonzero(mask)
    row_lengths = rows.n_words[row]
    column_lengths = columns.n_words[column]
    min_edits = edit_distance_lower_bound(
        rows.bag[row], row_lengths, columns.bag[column], column_lengths
    )
    mask[row, column] = min_edits <= method.max_edits(
        np.maximum(row_lengths, column_lengths)
    )
    if not mask.any():
        return mask

    row, column = np.nonzero(mask)
    sketch_matches = (rows.leaders[:, None] == columns.leaders)[row, column]
    in_lower_block = rows.searched & (rows.leaders < block_id)
    assigned_elsewhere = (
        sketch_matches & in_lower_block[row] & columns.searched[column]
    ).any(axis=1)
    mask[row, column] = ~assigned_elsewhere & (
        sketch_matches.sum(axis=1, dtype=np.int16) >= method.min_agreeing
    )
    return mask


def _align_groups(
    batches: Iterator[pa.RecordBatch], method: OrderMinHash
) -> Iterator[pa.RecordBatch]:
    current_group, buffered, parents = None, {}, {}

    def find_root(label: int) -> int:
        while label in parents:
            label = parents[label]
        return label

    for batch in batches:
        edges = []
        columns = (
            batch[name].to_pylist() for name in ("group", "node", "label", "partners")
        )
        for group, node, label, partners, words in zip(
            *columns, split_lowercase_words(batch["text"]), strict=True
        ):
            if group != current_group:
                current_group, buffered, parents = group, {}, {}
            if partners is None:
                buffered[node] = label, words
            for other_label, other_words in map(buffered.get, partners or ()):
                root = find_root(label)
                other_root = find_root(other_label)
                if root != other_root and method.are_similar(words, other_words):
                    parents[max(root, other_root)] = min(root, other_root)
                    edges.append((root, other_root))
        yield pa.RecordBatch.from_struct_array(pa.array(edges, _LINK_TYPE))
