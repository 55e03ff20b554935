"""Test that solving clusters connected by shared junctions separately still gives an optimal flow."""

import random

import pytest

from tablegap.functions.keys import node_key
from tablegap.graph import junctions
from tablegap.graph.flow import min_cost_flow
from tablegap.graph.market import UNIT
from tablegap.operators.many_columns import _build_flow_network
from tablegap.operators.pools import ColumnLayout
from tablegap.plans.staging import row_count, collect_scalar, stage
from tests.helpers import (
    random_category,
    create_df,
    logged,
    parametrize_plans,
    settings,
)

GAIN_SQL = f"sum(if(src_supply > 0, flow, 0) - flow * (cost / {UNIT}))"


@parametrize_plans("usual")
def test_connected_network_is_solved_optimally_in_small_subproblems(spark):
    rng = random.Random(8)
    layout = ColumnLayout(["home", "job"], ["pay"], 6)
    rows = [
        (True, *row, sign > 0, sign * rng.choice([1, 1, 1, 3]))
        for sign in (1, -1)
        for row in dict.fromkeys(
            (rng.randrange(900), random_category(rng, 2), random_category(rng, 7))
            for _ in range(1_500)
        )
    ]
    groups_df = create_df(
        spark,
        rows,
        "scope boolean, home int, job int, pay long, is_a boolean, supply long",
    )
    groups_df = stage(groups_df.withColumn("node", node_key("is_a", *layout.columns)))
    with settings(spark, {"spark.tablegap.pieceRows": 1_000}), logged(
        junctions
    ) as iterations:
        arcs_df = stage(_build_flow_network(groups_df, layout, None))
        total_gain = collect_scalar(junctions.flow_around_junctions(arcs_df), GAIN_SQL)
    assert total_gain == pytest.approx(
        collect_scalar(
            min_cost_flow(_build_flow_network(groups_df, layout, None)), GAIN_SQL
        ),
        abs=1e-8,
    )
    assert len(iterations) > 1
    assert max(iteration["arcs"] for iteration in iterations) < row_count(arcs_df) / 3
