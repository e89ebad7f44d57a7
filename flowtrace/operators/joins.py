"""Joins that stay parallel when the join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from flowtrace.operators.materialise import (
    add_pushdown_barrier,
    materialise_with_count,
    stored,
)
from flowtrace.session import get_shuffle_partitions

# About 100 MB as a hash table.
MAX_BROADCAST_KEYS = 2_000_000
ROWS_PER_SLICE = 100_000
ROWS_PER_TILE = 2000


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``table`` to ``rows`` on the shared ``keys`` using null-safe equality.

    Adaptive query execution (AQE) only splits a hot key if both sides come directly from a shuffle.
    A table that was just grouped by the keys does not, because a regular join reuses its partitioning.
    A null-safe join shuffles on derived keys, so it can always be split.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def skewed_left_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    slice_rows: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Left join with a materialised ``table`` whose join keys may be heavily skewed.

    AQE cannot split the right side of a left join, so the table's hot keys are salted into
    slices of about ``slice_rows`` rows, and matching left rows are replicated to every slice.
    """
    keys, num_slices = list(keys), col("_slices")
    slice_counts = table.groupBy(*keys).agg(
        ceil(count("*") / slice_rows).alias("_slices")
    )
    hot_keys, num_hot_keys = materialise_with_count(
        slice_counts.filter(num_slices > 1), stored
    )
    if not num_hot_keys:
        return rows.join(table, keys, "left")

    # Salt by row position: it distinguishes exact duplicates and is stable when a task rereads the table.
    table = table.withColumn("_position", monotonically_increasing_id())
    rows, table = (
        side.join(hot_keys, keys, "left").fillna({"_slices": 1})
        for side in (rows, table)
    )
    replicated = rows.withColumn("_slice", explode(sequence(lit(0), num_slices - 1)))
    salted = table.withColumn("_slice", col("_position") % num_slices).drop("_slices")
    joined = replicated.join(salted.hint("merge"), [*keys, "_slice"], "left")
    return joined.filter((num_slices == 1) | isnotnull("_position")).drop(
        "_slices", "_slice", "_position"
    )


def prefilter_by_key_hash(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, with rare false positives from 64-bit hash collisions.

    The hashes are counted first and broadcast if there are few enough, which avoids shuffling the rows.
    Otherwise the rows are shuffled once, by hash. Rows with the same key are all kept or all dropped.
    """
    hashes, num_hashes = materialise_with_count(
        keys_df.select(xxhash64(*key).alias("_hash")).distinct(), stored
    )
    if num_hashes <= MAX_BROADCAST_KEYS:
        hashes = broadcast(hashes)
    hashed = add_pushdown_barrier(rows.withColumn("_hash", xxhash64(*key)), "_hash")
    return hashed.join(hashes, "_hash", "left_semi").drop("_hash")


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split materialised rows into (regular, hot), where a hot key has more than ``max_rows`` rows.

    The hot part is None if there are no hot keys. Each regular key fits in one task. Keys must not be null.
    """
    hot_keys, num_hot_keys = materialise_with_count(
        rows.groupBy(*keys).count().filter(col("count") > max_rows), stored
    )
    if not num_hot_keys:
        return rows, None
    return rows.join(hot_keys, list(keys), "left_anti"), rows.join(
        hot_keys, list(keys), "left_semi"
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_rows: int = ROWS_PER_TILE,
) -> DataFrame:
    """Inner join on many-to-many keys.

    Such a key can have a small input but a huge output, which AQE cannot detect. Each key's
    matches are therefore split into tiles of about ``tile_rows`` rows per side, and the tiles
    are distributed over a fixed number of partitions. Smaller keys form a single tile and are not
    replicated. Both sides are read twice, so pass materialised DataFrames.
    """
    tagged_keys = left.select(*keys, lit(True).alias("_left")).unionAll(
        right.select(*keys, lit(False))
    )
    grid = (
        tagged_keys.groupBy(*keys)
        .agg(
            ceil(count_if("_left") / tile_rows).alias("_rows"),
            ceil(count_if(~col("_left")) / tile_rows).alias("_columns"),
        )
        .filter("_rows > 0 AND _columns > 0")
    )
    tile_key = [*keys, "_row", "_column"]

    def assign_tiles(side: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            lookup(side, grid, keys, "inner")
            .withColumn(salt_col, pmod(xxhash64(*side.columns), col(f"{salt_col}s")))
            .withColumn(
                replica_col, explode(sequence(lit(0), col(f"{replica_col}s") - 1))
            )
            .drop("_rows", "_columns")
            .repartition(get_shuffle_partitions(side.sparkSession), *tile_key)
        )

    joined = assign_tiles(left, "_row", "_column").join(
        assign_tiles(right, "_column", "_row").hint("merge"), tile_key
    )
    return joined.drop("_row", "_column")


def generate_tiled_pairs(
    rows: DataFrame, keys: Sequence[str], item_col: str, tile_rows: int = ROWS_PER_TILE
) -> DataFrame:
    """Generate each pair ``a`` < ``b`` of a key's distinct items exactly once, from materialised rows.

    A key's items are hashed into blocks of about ``tile_rows``. Each block and each pair of blocks
    forms a tile, and the tiles are distributed over a fixed number of partitions.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    block_id = col("_block")
    key_counts = rows.groupBy(*keys).agg(count("*").alias("_size")).filter("_size > 1")
    blocks = (
        lookup(rows, key_counts, keys, "inner")
        .withColumn("_blocks", ceil(col("_size") / tile_rows))
        .groupBy(
            *keys, "_blocks", pmod(xxhash64(item_col), col("_blocks")).alias("_block")
        )
        .agg(collect_list(item_col).alias("_items"))
        .withColumn("_other", explode(sequence(lit(0), col("_blocks") - 1)))
        .withColumn("_tile", sort_array(array(block_id, "_other")))
    )
    tiles = blocks.repartition(num_partitions, *keys, "_tile")
    tiles = tiles.groupBy(*keys, "_tile").agg(collect_list("_items").alias("_sides"))
    sides = col("_sides")
    position = col("_place")
    is_diagonal = expr("_tile[0] = _tile[1]")
    left_items = tiles.select("*", posexplode(sides[0]).alias("_place", "_a"))
    right_items = when(
        is_diagonal, F.slice(sides[0], position + 2, size(sides[0]))
    ).otherwise(get(sides, 1))
    pairs = left_items.select(*keys, "_a", explode(right_items).alias("_b"))
    return pairs.select(
        *keys, least("_a", "_b").alias("a"), greatest("_a", "_b").alias("b")
    )
