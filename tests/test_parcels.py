"""Tests that passing edges between steps as compressed blocks gives the same results as one row per edge."""

import random

import numpy as np
import pandas as pd
import pytest

from tablegap.matchers.optimal import _presolve_edges, with_gain
from tablegap.matchers.parcels import (
    Turn,
    _encode_blocks,
    _decode_blocks,
    prune_edges_iteratively,
    join_outcomes,
)
from tablegap.plans.staging import stage
from tests.helpers import create_df, parametrize_plans, settings, staged_tables


def create_large_edge_table(spark):
    id_exprs = (f"pmod(xxhash64(id, '{side}'), 2000) AS id_{side}" for side in "ab")
    pairs = spark.range(6_000).selectExpr("true AS scope", *id_exprs).distinct()
    return stage(
        with_gain(
            pairs.selectExpr("*", "pmod(xxhash64(id_a, id_b), 1000) / 1000 AS distance")
        )
    )


def test_block_encoding_round_trip_is_lossless():
    columns = {
        "zero": [0, 0, 0],
        "round": [10**15, 0, -(10**11)],
        "wide": [-(2**63), 2**63 - 1, 1],
    }
    edges = pd.DataFrame(
        {"bucket": 4, "is_copy": 0, **columns, "lowest": [-(2**63), 0, 0]},
        dtype=np.int64,
    )
    pd.testing.assert_frame_equal(
        _decode_blocks(_encode_blocks(edges).to_pylist()), edges
    )


@pytest.mark.parametrize("kind", ["long", "string"])
@parametrize_plans("usual", "split")
def test_computes_max_over_adjacent_edges_including_high_degree_nodes(spark, kind):
    rng = random.Random(62)
    pairs = {(rng.randrange(-40, 40), rng.randrange(80)) for _ in range(150)}
    pairs |= {pair for neighbor in range(40) for pair in ((0, neighbor), (neighbor, 0))}
    rows = [
        (scope, *pair, rng.randrange(-5, 60))
        for scope in (None, 0)
        for pair in sorted(pairs)
    ]
    cast_exprs = (f"cast({name} AS {kind})" for name in ("scope", "id_a", "id_b"))
    edges = stage(
        create_df(
            spark, rows, "scope long, id_a long, id_b long, gain long"
        ).selectExpr(*cast_exprs, "gain")
    )
    step_a = Turn("a", lambda batch: {"at_a": batch["gain"]}, ["gain", "at_a"])
    step_b = Turn(
        "b",
        lambda batch: {"at_b": batch["gain"], "low": 50 - batch["gain"]},
        ["gain", "at_a", "at_b", "low"],
    )
    _, remaining = prune_edges_iteratively(edges, step_a, [step_b], gain="gain")
    actual = join_outcomes(
        edges, remaining, at_a="at_a", at_b="at_b", low="low"
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        others = [
            other for other in actual if other.scope == row.scope and other is not row
        ]
        assert row.at_a == max(
            [0, *(other.gain for other in others if other.id_a == row.id_a)]
        )
        assert row.at_b == max(
            [0, *(other.gain for other in others if other.id_b == row.id_b)]
        )
        assert row.low == max(
            [0, *(50 - other.gain for other in others if other.id_b == row.id_b)]
        )


def test_optimal_presolve_does_not_stage_one_row_per_edge(spark):
    edges = create_large_edge_table(spark)
    with settings(
        spark, {"spark.tablegap.pieceRows": 2_000}
    ), staged_tables() as staged:
        _presolve_edges(edges)
    assert 0 < max(num_rows for _, num_rows in staged) < 100
