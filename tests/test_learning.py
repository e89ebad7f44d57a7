"""Tests for the machine learning jobs. Models are evaluated on held-out data."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from flowtrace import jobs
from flowtrace.model.payments import load_payments, filter_valid_time
from flowtrace.plans.learning.payments import build_payment_features, score_payments
from flowtrace.plans.learning.typologies import predict_typologies, build_shape_features
from flowtrace.schemas import RAW_KEY
from flowtrace.sources.tables import Table
from tests.support.compare import bag, query
from tests.support.graphs import add_reverse_edges, distances, successors
from tests.support.tables import (
    make_log_block,
    make_df,
    number_lines,
    make_payment,
    write_inputs,
)


def test_laundering_classifier_meets_auc_threshold_on_holdout_period(spark, sample_dir):
    scored_pdf = jobs.laundering_classifier(spark, sample_dir).toPandas()
    assert [(len(scored_pdf),)] == query(
        "SELECT count(*) FROM payments WHERE txn_time >= '2025-03-01'", sample_dir
    )
    assert scored_pdf["score"].between(0, 1).all()
    positive_scores, negative_scores = (
        scored_pdf["score"][scored_pdf["is_laundering"] == label].to_numpy()
        for label in (1, 0)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.8


def test_saved_payment_model_reproduces_scores_without_labels(
    spark, faulty_dir, tmp_path
):
    scores = bag(
        jobs.laundering_classifier(spark, faulty_dir, str(tmp_path), "2025-02-07"),
        *RAW_KEY,
        "score",
    )
    unlabelled_df = (
        filter_valid_time(load_payments(spark, faulty_dir))
        .replace([0, 1, 2], None, "is_laundering")
        .drop("flagged")
    )
    rescored_df = score_payments(
        PipelineModel.load(str(tmp_path / "payment_model")),
        build_payment_features(unlabelled_df),
    )
    assert scores and scores <= bag(rescored_df, *RAW_KEY, "score")


def test_holdout_labels_do_not_leak_into_scores(spark, tmp_path):
    def compute_scores(label: int):
        train_rows = [
            make_payment(f"A{n}", amount=float(n), is_laundering=int(n > 20))
            for n in range(40)
        ]
        holdout_rows = [
            row | {"timestamp_text": "2025/03/01 00:00", "is_laundering": label}
            for row in train_rows
        ]
        data_dir = write_inputs(
            tmp_path / str(label), hi_trans=train_rows + holdout_rows
        )
        return bag(jobs.laundering_classifier(spark, data_dir), "account", "score")

    assert compute_scores(0) == compute_scores(1)


def test_predicts_typologies_for_holdout_attacks_and_unlabelled_graphs(
    spark, sample_dir, tmp_path
):
    holdout_pdf = jobs.typology_classifier(spark, sample_dir, str(tmp_path)).toPandas()
    assert (holdout_pdf["attack_n"] % 5 == 0).all()
    assert (holdout_pdf["pattern_name"] == holdout_pdf["predicted_name"]).mean() >= 0.7

    edges = [
        edge
        for n in range(6)
        for edge in (("out", "hub", f"a{n}"), ("in", f"a{n}", "hub"))
    ]
    features_df = build_shape_features(
        make_df(spark, "name string, sender string, receiver string", edges), ["name"]
    )
    model = PipelineModel.load(str(tmp_path / "typology_model"))
    predictions = bag(predict_typologies(model, features_df), "name", "predicted_name")
    assert set(predictions) == {("out", "FAN-OUT"), ("in", "FAN-IN")}


def test_orphan_rings_match_connected_components_and_have_low_within_cluster_variance(
    spark, sample_dir, tmp_path
):
    feature_cols = ["account_count", "link_count", "max_fan_out", "max_fan_in"]
    rings_pdf = jobs.orphan_typology_clusters(
        spark, sample_dir, str(tmp_path)
    ).toPandas()

    edges = query(
        "SELECT DISTINCT sender, receiver FROM orphans WHERE sender <> receiver",
        sample_dir,
    )
    payees = successors(edges)
    payers = successors(edge[::-1] for edge in edges)
    undirected_graph = successors(add_reverse_edges(edges))
    expected = []
    for ring in {frozenset(distances(undirected_graph, account)) for account in payees}:
        out_degrees, in_degrees = (
            [len(adjacency[account]) for account in ring]
            for adjacency in (payees, payers)
        )
        expected.append(
            [
                *min(ring).split(" ", 1),
                len(ring),
                sum(out_degrees),
                max(out_degrees),
                max(in_degrees),
            ]
        )
    assert sorted(
        rings_pdf[["ring_bank", "ring_account", *feature_cols]].to_numpy().tolist()
    ) == sorted(expected)

    features = np.log(rings_pdf[feature_cols])
    within_cluster_sse = (
        ((features - features.groupby(rings_pdf["category"]).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        within_cluster_sse
        <= 0.15 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    assert rings_pdf.groupby(feature_cols)["category"].nunique().max() == 1
    summary_df = Table(spark, str(tmp_path / "ring_categories")).read()
    assert (
        dict(bag(summary_df, "category", "rings").keys())
        == rings_pdf["category"].value_counts().to_dict()
    )


@pytest.mark.parametrize("links", ["ab cd", "ab cd ef eg"])
def test_assigns_one_cluster_per_ring_shape_when_there_are_fewer_shapes_than_clusters(
    spark, tmp_path, links
):
    data_dir = write_inputs(
        tmp_path,
        hi_trans=[make_payment(*edge, is_laundering=1) for edge in links.split()],
    )
    assignments = bag(
        jobs.orphan_typology_clusters(spark, data_dir), "link_count", "category"
    )
    assert (
        len(assignments)
        == len({size for size, _ in assignments})
        == len({category for _, category in assignments})
    )


def test_orphan_rings_are_classified_with_the_typology_of_similar_logged_attacks(
    spark, tmp_path
):
    def make_fan_out(hub: str, size: int) -> list[dict]:
        return [make_payment(hub, f"{hub}-{n}", is_laundering=1) for n in range(size)]

    def make_cycle(start: str, size: int) -> list[dict]:
        nodes = [start, *(f"{start}-{n}" for n in range(1, size)), start]
        return [make_payment(*edge, is_laundering=1) for edge in pairwise(nodes)]

    builders = {"FAN-OUT": make_fan_out, "CYCLE": make_cycle}
    log_lines = [
        line
        for name, build in builders.items()
        for size in range(3, 9)
        for line in make_log_block(name, *build("x", size))
    ]
    non_transfers = [
        make_payment("self", "self", is_laundering=1),
        make_payment(None, is_laundering=1),
    ]
    ledger = make_fan_out("a", 12) + make_cycle("b", 5) + non_transfers
    rings_df = jobs.orphan_ring_typologies(
        spark,
        write_inputs(tmp_path, hi_trans=ledger, li_pattern_log=number_lines(log_lines)),
    )
    assert sorted(
        bag(
            rings_df.where("confidence > 0.8"),
            "ring_account",
            "link_count",
            "predicted_name",
        ).elements()
    ) == [
        ("a", 12, "FAN-OUT"),
        ("b", 5, "CYCLE"),
    ]


def test_proposes_only_recurring_shapes_that_match_no_known_typology(spark, tmp_path):
    def make_scheme(name: str, edges: str) -> list[dict]:
        return [
            make_payment(f"{name}-{src}", f"{name}-{dst}", is_laundering=1)
            for src, dst in edges.split()
        ]

    novel_rows = make_scheme("small", "ab bc bd") + make_scheme(
        "large", "ab bc bd be bf"
    )
    known_typology_rows = make_scheme("fan1", "ab ac") + make_scheme("fan2", "ab ac ad")
    non_recurring_rows = make_scheme("once", "ab bc cd ce")
    logged_attacks = [make_scheme(f"logged{n}", "ac bc cd") for n in range(2)]
    # This shape has a higher count among orphans than in the logs, but a lower relative frequency.
    logged_shape_rows = [
        row for n in range(3) for row in make_scheme(f"like{n}", "ac bc cd")
    ]
    data_dir = write_inputs(
        tmp_path,
        hi_trans=novel_rows
        + known_typology_rows
        + non_recurring_rows
        + logged_shape_rows,
        hi_pattern_log=number_lines(
            line
            for rows in logged_attacks
            for line in make_log_block("GATHER-SCATTER", *rows)
        ),
    )
    (proposal,) = jobs.discover_new_typologies(
        spark, data_dir, min_junctions=2
    ).collect()
    assert proposal.shape == "origin>splitter splitter>endpoint"
    assert (proposal.junctions, proposal.orphan_payments, proposal.example_account) == (
        2,
        8,
        "large-b",
    )
    assert (
        "from origin to splitter, from splitter to endpoint"
        in proposal.pattern_description
    )
