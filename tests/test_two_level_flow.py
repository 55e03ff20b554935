"""Tests that large networks are solved exactly in blocks, without the iteration count scaling with the block count."""

import random

import pytest

from tablegap import Roles, dataset_distance, match_rows, optimal_matching
from tablegap.graph import two_level_flow
from tests import brute_force
from tests.helpers import (
    create_case_tables,
    create_df,
    collect_by_key,
    logged,
    parametrize_plans,
    settings,
)

ROLES = Roles(values=["v"], differences=["w"])
SCHEMA = "v int, w double"


def drifting_case(rng, rows, num_keys, shift):
    """Generate a case with B's values shifted above A's, so flow crosses range boundaries throughout.

    Some values are rounded to the nearest ten to create duplicates.
    """

    def generate_rows(size, start):
        values = (
            round(start + rng.uniform(0, 100), rng.choice([-1, 3, 3, 3]))
            for _ in range(size)
        )
        return [
            (rng.choice([None, *range(num_keys), *range(num_keys // 2)]), value)
            for value in values
        ]

    return generate_rows(rows, 0), generate_rows(
        rng.choice([rows, rows - rows // 10, rows + rows // 10]), shift
    )


def check_optimal(spark, cases, piece_rows):
    with settings(spark, {"spark.tablegap.pieceRows": piece_rows}):
        matches = collect_by_key(
            match_rows(
                *create_case_tables(spark, cases, SCHEMA),
                ROLES,
                id_col="id",
                by=["trial"],
            )
        )
    for trial, case in enumerate(cases):
        brute_force.check_optimal(
            [row[1:] for row in matches[trial]], brute_force.numeric_costs(*case)
        )


@parametrize_plans("usual")
def test_range_partitioned_matching_is_optimal_for_low_and_high_key_cardinality(spark):
    rng = random.Random(1)
    with settings(spark, {"spark.tablegap.sliceRows": 400}):
        check_optimal(
            spark,
            [
                drifting_case(rng, 270, num_keys, shift)
                for num_keys in (1, 4, 90)
                for shift in (0, 30)
            ],
            240,
        )


@parametrize_plans("usual")
def test_cross_range_flow_converges_in_fewer_iterations_than_ranges(spark):
    tables = create_case_tables(
        spark, [drifting_case(random.Random(2), 6000, 1, 5)], SCHEMA
    )
    with settings(spark, {"spark.tablegap.pieceRows": 240}), logged(
        two_level_flow
    ) as iterations:
        partitioned_distance = dataset_distance(*tables, ROLES).first().distance
    assert partitioned_distance == pytest.approx(
        dataset_distance(*tables, ROLES).first().distance, abs=1e-12
    )
    assert (
        iterations[-1]["blocks"] >= 50
        and iterations[-1]["turn"] < iterations[-1]["blocks"] / 2
    )
    assert all(
        stats["largest"] <= 240 and stats["chains"] <= 40 * stats["blocks"]
        for stats in iterations
    )


@pytest.mark.parametrize("ids", [40, 160])
@parametrize_plans("usual")
def test_dense_component_converges_in_few_iterations_regardless_of_size(spark, ids):
    # All nodes share the same lowest-cost candidates, so no edge can be resolved locally.
    rng = random.Random(ids)
    pairs = [(a, (7 * a + step) % ids) for a in range(ids) for step in range(30)]
    edges = [
        (a, b, (a % 5 + b % 7) / 20 + rng.choice([0, 0, 0, 0.01])) for a, b in pairs
    ]
    limits = {"spark.tablegap.taskRows": 8 * ids, "spark.tablegap.pieceRows": 8 * ids}
    with settings(spark, limits), logged(two_level_flow) as iterations:
        matches = optimal_matching(
            create_df(spark, edges, "id_a long, id_b long, distance double")
        ).collect()
    brute_force.check_optimal(matches, brute_force.build_cost_matrix(edges))
    assert 0 < len(iterations) <= 20 and all(
        max(stats["largest"], stats["chains"]) <= 8 * ids for stats in iterations
    )


@pytest.mark.parametrize("links_below", [0, 10**6], ids=["as_arcs", "in_blocks"])
@parametrize_plans("usual")
def test_oversized_coarse_graph_is_solved_optimally(spark, links_below):
    coarse_graph = spark.range(40).selectExpr(
        *(
            "true AS scope",
            "0L AS block",
            "id AS chain",
            "0L AS src_price",
            "0L AS dst_price",
        ),
        "binary(string(id div 3)) AS src",
        "binary(string(id div 3 + id % 3)) AS dst",
        "pmod(xxhash64(id), 7) - 3 AS cost",
        "pmod(xxhash64(id, 1), 2) - cost AS back_cost",
        "pmod(xxhash64(id, 2), 4) AS capacity",
        "pmod(xxhash64(id, 3), 4) AS back_capacity",
    )
    with settings(spark, {"spark.tablegap.taskRows": 40 if links_below else 100}):
        edges = two_level_flow._solve_oversized(coarse_graph, links_below).collect()
    assert len(edges) == 40 and any(edge.change for edge in edges)
    for node in {edge.src for edge in edges} | {edge.dst for edge in edges}:
        assert (
            sum(
                edge.change * (1 if edge.src == node else -(edge.dst == node))
                for edge in edges
            )
            == 0
        )
    for edge in edges:
        price_diff = (
            edge.new_dst_price if edge.src != edge.dst else 0
        ) - edge.new_src_price
        forward_cost = edge.cost if edge.change >= 0 else -edge.back_cost
        backward_cost = edge.back_cost if edge.change <= 0 else -edge.cost
        assert edge.change == edge.capacity or (
            edge.change < edge.capacity and forward_cost >= price_diff
        )
        assert edge.change == -edge.back_capacity or (
            edge.change > -edge.back_capacity and backward_cost >= -price_diff
        )
