"""Test the correctness and shuffle counts of the bounds used to prune an edge table."""

import random

import pytest

from tablegap.matchers.auction import filter_contested_edges
from tablegap.matchers.bounds import Neighbourhoods
from tablegap.matchers.optimal import _presolve_edges, with_gain
from tablegap.plans.staging import stage
from tests.helpers import (
    create_df,
    parametrize_plans,
    settings,
    count_shuffles,
    staged_tables,
)

MULTI_PASS_CONF = {
    "spark.tablegap.pieceRows": 250,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def tied_edges(spark):
    """Build a skewed edge table with tied distances, where id 0 has a high degree on both sides."""
    rng = random.Random(61)
    pairs = {(rng.randrange(90), rng.randrange(90)) for _ in range(200)}
    pairs |= {pair for other_id in range(40) for pair in ((0, other_id), (other_id, 0))}
    rows = [(None, *pair, rng.randrange(20) / 20) for pair in sorted(pairs)]
    return stage(
        with_gain(
            create_df(spark, rows, "scope int, id_a long, id_b long, distance double")
        )
    )


@pytest.mark.parametrize("side", "ab")
@parametrize_plans("usual", "split")
def test_best_of_others_computes_max_over_adjacent_edges_in_one_shuffle(spark, side):
    edges_df = tied_edges(spark)
    result_df = Neighbourhoods(edges_df).best_of_others(
        edges_df, side, top="gain", sum="id_a + id_b - 30"
    )
    assert count_shuffles(result_df) == 1
    rows, id_col = result_df.collect(), f"id_{side}"
    assert len(rows) == edges_df.count()
    for row in rows:
        adjacent_edges = [
            other for other in rows if other[id_col] == row[id_col] and other is not row
        ]
        assert row.top == max([0, *(other.gain for other in adjacent_edges)])
        assert row.sum == max(
            [0, *(other.id_a + other.id_b - 30 for other in adjacent_edges)]
        )


def test_presolve_uses_at_most_three_shuffles_per_pass(spark):
    edges_df = tied_edges(spark)
    with settings(spark, MULTI_PASS_CONF), staged_tables() as staged:
        passes, _ = _presolve_edges(edges_df)
        assert 0 < sum(count_shuffles(df) for df, _ in staged) <= 3 * len(passes)


def test_reserve_pass_uses_at_most_five_shuffles_and_preserves_gain(spark):
    edges_df = tied_edges(spark)
    with settings(spark, MULTI_PASS_CONF), staged_tables() as staged:
        contested_edges = filter_contested_edges(edges_df).collect()
        assert 0 < sum(count_shuffles(df) for df, _ in staged) <= 5
    assert not any("distance" in df.columns for df, _ in staged)
    gains = {(edge.id_a, edge.id_b): edge.gain for edge in edges_df.collect()}
    for edge in contested_edges:
        assert edge.gain > 0 and min(edge.src_reserve, edge.dst_reserve) >= 0
        assert (
            edge.gain + edge.src_reserve + edge.dst_reserve
            == gains[edge.id_a, edge.id_b]
        )


def test_reserve_passes_do_not_stage_per_edge_rows(spark):
    edges_df = tied_edges(spark)
    with settings(spark, MULTI_PASS_CONF), staged_tables() as staged:
        num_contested = filter_contested_edges(edges_df).count()
    assert 0 < max(num_rows for _, num_rows in staged) < num_contested / 5
