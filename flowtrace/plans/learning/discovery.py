"""Discover candidate typologies from recurring graph shapes in orphan payments.

An account's *role* is determined by its in-degree and out-degree, each bucketed as zero, one or many. A
*junction* is an account with either degree above one, and its *shape* is the set of its link types
(source role to destination role). Shapes ignore size, so fan-outs to three and thirty accounts are equivalent.
Shapes are also local, so they can be detected even when many schemes overlap in one connected component.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    expr,
    format_string,
    get,
    greatest,
    isnull,
    lit,
    replace,
    sha1,
    size,
    sort_array,
    struct,
    substring,
    upper,
    when,
)

from flowtrace.functions.keys import split_account_key
from flowtrace.model.labels import MATCH_KEY, find_orphans
from flowtrace.model.pattern_log import TYPOLOGIES, load_entries
from flowtrace.model.payments import build_links, load_flagged_payments
from flowtrace.operators.graph.edges import degrees
from flowtrace.operators.joins import lookup
from flowtrace.operators.materialise import checkpointed, materialise_with_metrics

# Role name and description, keyed by (in-degree, out-degree); 2 means two or more.
ROLES = {
    (0, 1): ("origin", "only pays, one account"),
    (0, 2): ("distributor", "only pays, several accounts"),
    (1, 0): ("endpoint", "only receives, from one account"),
    (1, 1): ("relay", "passes from one account to one"),
    (1, 2): ("splitter", "passes from one account to several"),
    (2, 0): ("collector", "only receives, from several accounts"),
    (2, 1): ("merger", "passes from several accounts to one"),
    (2, 2): ("hub", "passes from several accounts to several"),
}

# Link types in each typology's canonical form. A shape is known if a single typology covers all its link types.
TYPOLOGY_LINKS = {
    "FAN-OUT": ["distributor>endpoint"],
    "FAN-IN": ["origin>collector"],
    "CYCLE": ["relay>relay"],
    "BIPARTITE": ["distributor>collector", "distributor>endpoint", "origin>collector"],
    "SCATTER-GATHER": ["distributor>relay", "relay>collector"],
    "GATHER-SCATTER": ["origin>hub", "hub>endpoint"],
    "RANDOM": ["origin>relay", "relay>relay", "relay>endpoint"],
    "SINGLE": ["origin>endpoint"],
}


def find_junctions(links: DataFrame) -> DataFrame:
    """Return ``role``, ``shape``, ``links`` and ``payments`` per ``graph`` and junction (``node``).

    The input must already be materialised.
    """
    role_names = [ROLES.get(divmod(index, 3), ("",))[0] for index in range(9)]
    role = get(lit(role_names), expr("int(3 * least(fan_in, 2) + least(fan_out, 2))"))
    roles = degrees(links, ["graph"]).select("graph", "node", role)
    for side in ("src", "dst"):
        links = lookup(
            links, roles.toDF("graph", side, f"{side}_role"), ["graph", side]
        )
    return (
        links.selectExpr("*", "stack(2, src, src_role, dst, dst_role) AS (node, role)")
        .filter(~col("role").isin("origin", "relay", "endpoint"))
        .groupBy("graph", "node", "role")
        .agg(
            sort_array(collect_set(concat_ws(">", "src_role", "dst_role"))).alias(
                "shape"
            ),
            count("*").alias("links"),
            F.sum("payments").alias("payments"),
        )
    )


def propose_typologies(
    payments: DataFrame, entries: DataFrame, min_junctions: int
) -> DataFrame:
    """Return unknown junction shapes that are relatively more frequent among orphans than in logged attacks.

    Each logged attack is a separate graph; all orphans form one additional graph with a null ``graph`` key.
    """
    entries = checkpointed(
        entries.select(*MATCH_KEY, "attack_id", "pattern_name", "sender", "receiver")
    )
    logged = entries.filter(col("pattern_name").isin(*TYPOLOGIES)).withColumnRenamed(
        "attack_id", "graph"
    )
    links = build_links(logged, ["graph"]).unionByName(
        build_links(find_orphans(payments, entries)), allowMissingColumns=True
    )

    def when_orphan(value: Column) -> Column:
        return when(isnull("graph"), value)

    shapes = (
        find_junctions(checkpointed(links))
        .groupBy("role", "shape")
        .agg(
            count_if(isnull("graph")).alias("junctions"),
            count("graph").alias("logged_junctions"),
            F.sum(when_orphan(col("payments"))).alias("orphan_payments"),
            F.max(when_orphan(struct("links", "node"))).alias("largest"),
        )
        .withColumn("closest", _closest_typology(col("shape")))
    )
    shapes, orphan_total, logged_total = materialise_with_metrics(
        shapes, F.sum("junctions"), F.sum("logged_junctions")
    )
    is_overrepresented = col("junctions") / (orphan_total or 1) > col(
        "logged_junctions"
    ) / (logged_total or 1)
    is_new = (col("closest.covered") < 1) & is_overrepresented
    shape = array_join("shape", " ")
    return shapes.filter(is_new & (col("junctions") >= min_junctions)).select(
        upper(concat_ws("-", "role", substring(sha1(shape), 1, 8))).alias(
            "pattern_name"
        ),
        _describe_shape(shape).alias("pattern_description"),
        shape.alias("shape"),
        when(col("closest.covered") > 0, col("closest.name")).alias("closest_typology"),
        "junctions",
        "logged_junctions",
        "orphan_payments",
        col("largest.links").alias("max_links"),
        *split_account_key("largest.node", "example_bank", "example_account"),
    )


def _describe_shape(shape: Column) -> Column:
    flow_text = replace(replace(shape, lit(" "), lit(", from ")), lit(">"), lit(" to "))
    role_descriptions = (
        when(shape.contains(name), f"Each {name} {description}.")
        for name, description in ROLES.values()
    )
    return concat_ws(
        " ",
        format_string("Around one %s, money goes from %s.", "role", flow_text),
        *role_descriptions,
    )


def _closest_typology(shape: Column) -> Column:
    """Return the ``name`` of the typology covering the most link types in the shape, and the fraction ``covered``.

    Ties are broken in favour of the typology with the fewest link types.
    """
    return greatest(
        *(
            struct(
                (size(array_intersect(shape, lit(link_types))) / size(shape)).alias(
                    "covered"
                ),
                lit(-len(link_types)).alias("simplicity"),
                lit(name).alias("name"),
            )
            for name, link_types in TYPOLOGY_LINKS.items()
        )
    )


def discover_new_typologies(
    spark: SparkSession, data_dir: str, min_junctions: int = 4
) -> DataFrame:
    """Propose new typologies from recurring orphan shapes that the eight known typologies do not cover.

    A shape is proposed if no canonical typology covers it, it occurs at ``min_junctions`` or more orphan
    junctions, and its relative frequency is higher than in the logged attacks. Each proposal includes a stable
    name, a description, the closest known typology, and its highest-degree account as an example.
    """
    return propose_typologies(
        load_flagged_payments(spark, data_dir),
        load_entries(spark, data_dir),
        min_junctions,
    )
