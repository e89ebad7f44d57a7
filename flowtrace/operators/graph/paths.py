"""Multi-source shortest-path searches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain, count, repeat

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, dense_rank, expr, lit, xxhash64

from flowtrace.operators.graph.adjacency import Adjacency
from flowtrace.operators.joins import prefilter_by_key_hash
from flowtrace.operators.materialise import (
    checkpointed,
    materialise_with_count,
    materialise_with_metrics,
    make_rolling_materialiser,
    stored,
)
from flowtrace.operators.ranking import top_n_per_key

# Most searches converge within this many iterations and avoid the cost of building shortcuts.
STEPS_BEFORE_SHORTCUTS = 16
# Up to this many rows, reshuffling the whole state is cheaper than offloading its inactive rows.
MAX_IDLE_ROWS = 500_000
_SHORTCUT_SOURCES, _SHORTCUT_TIMES = 3, 32


def build_routes(edges: DataFrame, time: str | None = None) -> Adjacency:
    """Build the graph for ``propagate_min_values``, with ``hops`` (1), ``departs`` and ``arrives`` (both ``time``)."""
    edge_time = col(time) if time else lit(0)
    return Adjacency(
        edges.select(
            "src",
            "dst",
            expr("1L AS hops"),
            edge_time.alias("departs"),
            edge_time.alias("arrives"),
        )
    )


def propagate_min_values(
    graph: Adjacency,
    start: DataFrame,
    next_value: Column,
    within: Sequence[str] = (),
    max_hops: int | None = None,
    steps_before_shortcuts: int = STEPS_BEFORE_SHORTCUTS,
) -> DataFrame:
    """Return the minimum ``value`` for each ``node`` reachable from the nodes and initial values in ``start``.

    ``graph`` comes from ``build_routes``. ``next_value`` computes the value after a route from the
    previous value and the route's columns, or null if the route cannot be taken. It must be monotonic
    and must never decrease a value. The ``within`` columns identify independent searches.

    Improved values are propagated along all edges until convergence. That takes one iteration per
    hop, so a deep search without ``max_hops`` also follows shortcut edges. These double in length
    each iteration, so a long chain is traversed in a logarithmic number of iterations.

    Searches end with many iterations that update few rows. The inactive rows of a large state are
    then offloaded to storage, and only those that receive a candidate value are shuffled again.
    """
    state_key = [*within, "node"]
    min_value = F.min("value").alias("value")
    improved = (~F.min("value").eqNullSafe(F.min("known"))).alias("improved")
    if max_hops is None:
        shortcuts_by_step = chain(
            repeat(None, steps_before_shortcuts), _generate_shortcut_edges(graph)
        )
    else:
        shortcuts_by_step = repeat(None, max_hops)

    state = checkpointed(
        start.groupBy(*state_key).agg(min_value, lit(True).alias("improved"))
    )
    offloaded: list[DataFrame] = []
    for shortcuts in shortcuts_by_step:
        messages = (
            _relax_edges(graph, state, shortcuts)
            .select(*state_key, next_value.alias("value"))
            .filter("value IS NOT NULL")
        )
        known = state.drop("improved")
        if offloaded:
            messages = checkpointed(messages)
            known = known.unionByName(
                prefilter_by_key_hash(
                    reduce(DataFrame.unionByName, offloaded), messages, state_key
                )
            )
        candidates = known.withColumn("known", col("value")).unionByName(
            messages, allowMissingColumns=True
        )
        state, state_size, num_improved = materialise_with_metrics(
            candidates.groupBy(*state_key).agg(min_value, improved),
            F.count("*"),
            count_if("improved"),
        )
        if not num_improved:
            break
        if max_hops is None and state_size > max(MAX_IDLE_ROWS, 5 * num_improved):
            offloaded.append(stored(state.filter("NOT improved").drop("improved")))
            state = checkpointed(state.filter("improved"))

    reached = reduce(DataFrame.unionByName, offloaded, state.drop("improved"))
    return reached.groupBy(*state_key).agg(min_value) if offloaded else reached


def _relax_edges(
    graph: Adjacency, state: DataFrame, shortcuts: DataFrame | None
) -> DataFrame:
    """Propagate newly improved values along the edges, and all values along any new shortcuts."""
    via_edges = graph.follow(state.filter("improved"))
    if shortcuts is None:
        return via_edges
    via_shortcuts = state.withColumnRenamed("node", "src").join(shortcuts, "src")
    return via_edges.unionByName(
        via_shortcuts.drop("src").withColumnRenamed("dst", "node")
    )


def _generate_shortcut_edges(graph: Adjacency) -> Iterator[DataFrame]:
    """Yield sampled shortcuts of 2, 4, 8, ... hops until none remain, then restart with a new seed.

    Shortcuts are real paths and the search also follows every edge, so sampling affects speed but not results.
    Each DataFrame is only valid until the next one is requested.
    """
    materialise = make_rolling_materialiser()
    for seed in count():
        shortcuts = materialise(_prune_paths(graph.edges, seed))
        for _ in range(graph.edge_count.bit_length() + 1):
            doubled = (
                shortcuts.alias("a")
                .join(
                    shortcuts.alias("b"),
                    expr("a.dst = b.src AND a.src != b.dst AND a.arrives <= b.departs"),
                )
                .selectExpr(
                    "a.src",
                    "b.dst",
                    "a.hops + b.hops AS hops",
                    "a.departs",
                    "b.arrives",
                )
            )
            shortcuts, num_shortcuts = materialise_with_count(
                _prune_paths(doubled, seed), materialise
            )
            yield shortcuts
            if not num_shortcuts:
                break


def _prune_paths(paths: DataFrame, seed: int) -> DataFrame:
    """Keep the earliest arrivals from a few sampled sources per destination, to prevent path explosion."""
    latest_departures = paths.groupBy("src", "dst", "hops", "arrives").agg(
        F.max("departs").alias("departs")
    )
    earliest_arrivals = top_n_per_key(
        latest_departures, ["src", "dst"], ["arrives"], _SHORTCUT_TIMES
    )
    sample_window = Window.partitionBy("dst").orderBy(xxhash64("src", "dst", lit(seed)))
    ranked = earliest_arrivals.withColumn("place", dense_rank().over(sample_window))
    return ranked.filter(col("place") <= _SHORTCUT_SOURCES).drop("place")
