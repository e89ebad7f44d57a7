"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two word-bigram models are fitted on the full target and background corpora. To make them comparable,
background counts are scaled to the target's size, both models keep the words and bigrams with a scaled
count of at least two in either corpus, and both use the same smoothing. Out-of-vocabulary words map to
a single unknown token. ::

    P(word)           = (count(word) + 1) / (tokens + vocabulary size + 1)
    P(word | context) = (count(context, word) + spare(context) * P(word)) / (count(context) + unigram weight)

``spare`` is a context's backoff mass: that denominator minus the counts of its retained bigrams. Every
token occurs once as a word and once as a context, so a text's cost in bits is additive: a cost per
word, minus a saving per retained bigram. The cost table is unbounded in size. Its most frequent rows
are broadcast and the rest are joined; the split does not affect the scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    rint,
    shiftleft,
    shiftright,
    struct,
)

from flowtrace.llm import arrays
from flowtrace.llm.arrays import Words
from flowtrace.llm.frames import prepare_for_udfs, sanitised_text
from flowtrace.operators.joins import MAX_BROADCAST_KEYS, lookup
from flowtrace.operators.materialise import (
    materialise_with_count,
    materialise_with_metrics,
    result_only,
    stored,
)
from flowtrace.session import get_shuffle_partitions

CORPORA = ("target", "background")
_SUM_COLUMNS = (*CORPORA, "n_known")
# End-of-text marker, also used as the context of a text's first word.
_BOUNDARY_TOKEN = arrays.GOLDEN_GAMMA.astype(np.int64)
# Costs are integer nanobits, so sums do not depend on aggregation order.
_NANOBITS_PER_BIT = 1e9
# Partial bigram counts are over three times the size of the stored texts, so each pass shuffles only a subset.
_BIGRAM_PASSES = 3
# Maximum number of 64-bit cells in the key bitmap (32 MB).
_MAX_CELLS = 1 << 22
_TOKENS_PER_TALLY = 1 << 22
_KEYS_PER_BATCH = 1 << 16
_TOKENS_PER_SHARD = 1 << 19


@dataclass(frozen=True)
class Smoothing:
    """A word or bigram is retained if its scaled count in either corpus is at least ``min_count``.

    A context's bigram counts are smoothed with ``unigram_weight`` pseudo-counts from the unigram model.
    """

    min_count: int = 2
    unigram_weight: float = 100.0

    def __post_init__(self) -> None:
        if self.min_count < 1 or self.unigram_weight <= 0:
            raise ValueError("min_count and unigram_weight must be positive")


def score_documents(
    docs: DataFrame,
    target: DataFrame,
    smoothing: Smoothing = Smoothing(),
    max_broadcast: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return each document's loss in bits per token under both models, and their difference as ``score``.

    ``docs`` is also the background corpus. A lower score means a document is more similar to
    ``target``. Tokens are a text's words plus an end-of-text marker, so a null or empty text has one.
    Long texts are not truncated, and duplicate rows are all counted and returned. If the target
    is empty, both models are empty and every score is 0.

    At most ``max_broadcast`` words and bigrams are broadcast. Each remaining one accounts for under
    ``2 / max_broadcast`` of the documents' tokens, so their join has no hot key.
    """
    text_col = sanitised_text().alias("text")
    with result_only(docs.sparkSession) as store_result:
        corpora = dict(
            zip(
                CORPORA,
                (
                    stored(prepare_for_udfs(target).select(text_col)),
                    docs.select(text_col),
                ),
                strict=True,
            )
        )
        costs, unknown_cost = _fit_language_models(corpora, smoothing)
        costs, n_keys = materialise_with_count(costs, store_result)
    if n_keys <= max_broadcast:
        sums = _sum_broadcast_costs(docs, _CostLookup.of(costs, np.zeros(1, np.int64)))
    else:
        frequent, rare = _split_for_broadcast(costs, n_keys, max_broadcast)
        sums = _join_remaining_costs(
            _sum_broadcast_costs(
                docs, _CostLookup.of(frequent, _build_key_bitmap(rare, n_keys))
            ),
            rare,
        )

    n_unknown = col("n_tokens") - col("n_known")
    loss = {
        name: (col(name) + n_unknown * unknown_cost[name])
        / _NANOBITS_PER_BIT
        / col("n_tokens")
        for name in CORPORA
    }
    return sums.select(
        "doc_id",
        "n_tokens",
        n_unknown.alias("n_unknown"),
        *(loss[name].alias(f"{name}_loss") for name in CORPORA),
        (loss["target"] - loss["background"]).alias("score"),
    )


def _fit_language_models(
    corpora: dict[str, DataFrame], smoothing: Smoothing
) -> tuple[DataFrame, dict[str, Column]]:
    """Fit both models, returning the table from ``_build_cost_table`` and each model's unknown-token cost."""
    word_counts = _merge_counts(
        _partial_counts(corpora, _count_word_batches, "word long, count long"), "word"
    )
    word_counts, *corpus_sizes = materialise_with_metrics(
        word_counts, *map(F.sum, CORPORA), keep=stored
    )
    target_tokens, background_tokens = (size or 0 for size in corpus_sizes)

    def scale_and_prune(counts: DataFrame) -> DataFrame:
        scaled = counts.withColumn(
            "background",
            col("background") * (target_tokens / max(background_tokens, 1)),
        )
        return scaled.where(greatest(*CORPORA) >= smoothing.min_count)

    counts_by_pass = (
        _count_bigrams(corpora, target_tokens + background_tokens, i)
        for i in range(_BIGRAM_PASSES)
    )
    bigrams = reduce(
        DataFrame.unionAll,
        (stored(scale_and_prune(counts)) for counts in counts_by_pass),
    )
    vocabulary, *totals = materialise_with_metrics(
        scale_and_prune(word_counts), F.count("*"), *map(F.sum, CORPORA), keep=stored
    )
    vocab_size, *n_known = (total or 0 for total in totals)

    def unigram_prob(count: Column) -> Column:
        return (count + 1) / (target_tokens + vocab_size + 1)

    costs = _build_cost_table(
        vocabulary,
        bigrams,
        unigram_prob,
        smoothing.unigram_weight,
        max(target_tokens, 1),
    )
    return costs, {
        name: _cost_in_nanobits(unigram_prob(lit(target_tokens - n)))
        for name, n in zip(CORPORA, n_known, strict=True)
    }


def _build_cost_table(
    vocabulary: DataFrame,
    bigrams: DataFrame,
    unigram_prob: Callable[[Column], Column],
    unigram_weight: float,
    tokens: int,
) -> DataFrame:
    """Build a row per retained word or bigram: its ``key``, background ``share`` and contribution to a text's sums."""

    def word_stats(name: str) -> Column:
        total = col(name) + unigram_weight
        backoff = total - coalesce(col(f"taken_{name}"), lit(0))
        return struct(
            unigram_prob(col(name)).alias("chance"),
            backoff.alias("spare"),
            total.alias("total"),
        ).alias(name)

    def word_cost(name: str) -> Column:
        return _cost_in_nanobits(
            col(f"{name}.chance") * col(f"{name}.spare") / col(f"{name}.total")
        )

    def bigram_cost(name: str) -> Column:
        return _cost_in_nanobits(
            1 + col(name) / (col(f"spare_{name}") * col(f"chance_{name}"))
        )

    share = (col("background") / tokens).alias("share")
    context_totals = bigrams.groupBy(col("context").alias("word")).agg(
        *(F.sum(n).alias(f"taken_{n}") for n in CORPORA)
    )
    words = stored(
        vocabulary.join(context_totals, "word", "left").select(
            "word", share, *map(word_stats, CORPORA)
        )
    )
    for join_key, field in (("context", "spare"), ("word", "chance")):
        stat_cols = (col(name)[field].alias(f"{field}_{name}") for name in CORPORA)
        bigrams = lookup(
            bigrams, words.select(col("word").alias(join_key), *stat_cols), [join_key]
        )
    bigram_key = shiftleft("context", 1).bitwiseXOR(col("word"))
    return (
        words.select("word", "share", *map(word_cost, CORPORA), lit(1))
        .unionAll(bigrams.select(bigram_key, share, *map(bigram_cost, CORPORA), lit(0)))
        .toDF("key", "share", *_SUM_COLUMNS)
    )


def _cost_in_nanobits(factor: Column) -> Column:
    return rint(-_NANOBITS_PER_BIT * log2(factor)).cast("long")


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes, with a boundary token after each text, and the texts' offsets into them.

    The last token is a boundary, so rolling the array by one gives every token its context, including the first.
    """
    words = Words(texts)
    hashes = np.insert(
        words.hashes().view(np.int64), words.offsets[1:], _BOUNDARY_TOKEN
    )
    return hashes, arrays.lengths_to_offsets(words.counts + 1)


def _count_bigrams(corpora: dict[str, DataFrame], tokens: int, turn: int) -> DataFrame:
    """Count the bigrams assigned to pass ``turn``. Partial counts are packed into arrays to reduce shuffle size."""
    shuffle_partitions = get_shuffle_partitions(corpora["target"].sparkSession)
    shards = min(
        max(tokens // (_BIGRAM_PASSES * _TOKENS_PER_SHARD), shuffle_partitions),
        32 * shuffle_partitions,
    )
    count_fn = partial(_count_bigram_batches, turn=turn, shards=shards)
    schema = "shard int, context array<long>, word array<long>, count array<int>"
    partitioned = _partial_counts(corpora, count_fn, schema).repartitionById(
        shards, "shard"
    )
    partial_counts = partitioned.select(
        "shard", "corpus", inline(arrays_zip("context", "word", "count"))
    )
    return _merge_counts(partial_counts, "shard", "context", "word").drop("shard")


def _partial_counts(
    corpora: dict[str, DataFrame], count_fn: Callable, schema: str
) -> DataFrame:
    """Return partial counts tagged with their ``corpus`` index. Tasks pre-aggregate millions of tokens at a time."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in arrays.rebatch(
            (_hash_tokens(batch["text"])[0] for batch in batches), _TOKENS_PER_TALLY
        ):
            yield from count_fn(tokens)

    def count_corpus(name: str) -> DataFrame:
        return (
            corpora[name]
            .mapInArrow(count_partition, schema)
            .withColumn("corpus", lit(CORPORA.index(name)))
        )

    return DataFrame.unionAll(*map(count_corpus, CORPORA))


def _merge_counts(partial_counts: DataFrame, *keys: str) -> DataFrame:
    sums = (
        expr(f"sum(IF(corpus = {index}, count, 0)) AS {name}")
        for index, name in enumerate(CORPORA)
    )
    return partial_counts.groupBy(*keys).agg(*sums)


def _count_word_batches(tokens: np.ndarray) -> list[pa.RecordBatch]:
    return pa.table(
        list(np.unique(tokens, return_counts=True)), ["word", "count"]
    ).to_batches(_KEYS_PER_BATCH)


def _count_bigram_batches(
    tokens: np.ndarray, turn: int, shards: int
) -> Iterator[pa.RecordBatch]:
    in_pass = (_key(np.roll(tokens, 1), tokens) >> 32) % _BIGRAM_PASSES == turn
    pairs, words = pd.factorize(tokens)
    pairs |= np.roll(pairs, 1) << 32
    pairs, counts = np.unique(pairs[in_pass], return_counts=True)
    shard_ids = (_key(words[pairs >> 32], words[pairs & 0xFFFFFFFF]) % shards).astype(
        np.min_scalar_type(shards)
    )
    for idx in np.split(
        np.argsort(shard_ids, kind="stable"),
        range(_KEYS_PER_BATCH, len(shard_ids), _KEYS_PER_BATCH),
    ):
        batch, shard_starts = pairs[idx], np.flatnonzero(
            arrays.run_starts(shard_ids[idx])
        )
        columns = {
            "context": words[batch >> 32],
            "word": words[batch & 0xFFFFFFFF],
            "count": counts[idx].astype(np.int32),
        }
        lists = {
            name: arrays.list_array(values, np.append(shard_starts, len(idx)))
            for name, values in columns.items()
        }
        yield pa.record_batch(
            {"shard": shard_ids[idx[shard_starts]].astype(np.int32), **lists}
        )


def _key(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return contexts << 1 ^ words


def _split_for_broadcast(
    costs: DataFrame, n_keys: int, most: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``costs`` into up to ``most`` rows with the highest ``share``, and the rest. Shares sum to at most 2."""
    relative_error = 0.001
    (quantile,) = costs.approxQuantile(
        "share", [min(1 - most / n_keys + relative_error, 1.0)], relative_error
    )
    is_frequent = col("share") > min(quantile, 2 / most)
    return costs.where(is_frequent), costs.where(~is_frequent)


def _build_key_bitmap(costs: DataFrame, n_keys: int) -> np.ndarray:
    """Build a single-hash Bloom filter of the keys. Most of a text's bigrams have no cost row, and it lets them skip the join."""
    bitmap = np.zeros(min(n_keys // 4 + 1, _MAX_CELLS), np.int64)
    by_cell = costs.groupBy(pmod(shiftright("key", 6), len(bitmap)).alias("cell"))
    for batch in (
        by_cell.agg(expr("bit_or(shiftleft(1L, int(key & 63))) AS bits"))
        .toArrow()
        .to_batches()
    ):
        bitmap[batch["cell"].to_numpy()] = batch["bits"].to_numpy()
    return bitmap


@dataclass(frozen=True)
class _CostLookup:
    """The broadcast cost rows, a trailing zero row for misses, and a Bloom filter (``marks``) of the remaining keys."""

    keys: pd.Index
    summands: np.ndarray
    marks: np.ndarray

    @classmethod
    def of(cls, costs: DataFrame, bitmap: np.ndarray) -> _CostLookup:
        table = costs.select("key", *_SUM_COLUMNS).toArrow()
        summands = np.zeros((len(table) + 1, len(_SUM_COLUMNS)), np.int64)
        for index, name in enumerate(_SUM_COLUMNS):
            summands[:-1, index] = table[name].to_numpy()
        return cls(pd.Index(table["key"].to_numpy()), summands, bitmap)

    def add_up(self, texts: pa.Array) -> pa.Array:
        tokens, offsets = _hash_tokens(texts)
        keys = np.column_stack([tokens, _key(np.roll(tokens, 1), tokens)]).ravel()
        indices = self.keys.get_indexer(keys)
        sums = arrays.segment_sums(self.summands.take(indices, axis=0), 2 * offsets)
        needs_join = (indices < 0) & (
            self.marks[(keys >> 6) % len(self.marks)] >> (keys & 63) & 1 == 1
        )
        return arrays.struct_array(
            n_tokens=np.diff(offsets),
            **dict(zip(_SUM_COLUMNS, sums.T.copy(), strict=True)),
            missed=arrays.list_array(
                keys[needs_join],
                arrays.lengths_to_offsets(arrays.segment_sums(needs_join, 2 * offsets)),
            ),
        )


def _sum_broadcast_costs(docs: DataFrame, costs: _CostLookup) -> DataFrame:
    """Sum the broadcast word and bigram costs per document, and list the keys that still need a join in ``missed``."""
    broadcast_costs = docs.sparkSession.sparkContext.broadcast(costs)

    def sum_costs(texts: pa.Array) -> pa.Array:
        return broadcast_costs.value.add_up(texts)

    schema = (
        "n_tokens long, target long, background long, n_known long, missed array<long>"
    )
    return docs.select(
        "doc_id", arrow_udf(sum_costs, schema)(sanitised_text()).alias("sums")
    ).select("doc_id", "sums.*")


def _join_remaining_costs(sums: DataFrame, costs: DataFrame) -> DataFrame:
    """Add the non-broadcast costs to the sums with a join. Only keys are shuffled, not texts."""
    sums = stored(sums.withColumn("row", monotonically_increasing_id()))
    matched = sums.select("row", explode("missed").alias("key")).join(costs, "key")
    remaining_sums = matched.groupBy("row").agg(
        *(F.sum(name).alias(f"more_{name}") for name in _SUM_COLUMNS)
    )
    totals = {
        name: col(name) + coalesce(f"more_{name}", lit(0)) for name in _SUM_COLUMNS
    }
    return sums.join(remaining_sums, "row", "left").withColumns(totals)
