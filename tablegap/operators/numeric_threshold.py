"""Optimal matching under the numeric metric, restricted to pairs below a threshold, without enumerating those pairs.

Each line is split into *bands* whose width is the matching radius given by the threshold. Any two rows in a band can
match, so flow within a band is unrestricted. An A row can also match the nearest part of each adjacent band. To model
this, each band has two directed *lanes*: flow enters at the limit of the A row's radius and moves back towards that
row, passing only the B rows it can match. The network has about a dozen arcs per distinct row, for any threshold.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.functions.keys import node_key
from tablegap.graph.flow import min_cost_flow
from tablegap.graph.line_auction import bid_within_reach
from tablegap.graph.lines import with_line_columns
from tablegap.graph.lines_in_task import CROSSING_COST
from tablegap.graph.market import MEMBER_CAPACITY, UNIT
from tablegap.operators.numeric_matching import (
    POSITIONS,
    pair_in_order,
    assign_positions,
)
from tablegap.operators.numeric_scale import expand_to_key_and_common_lines
from tablegap.plans.groups import split_groups_by_size
from tablegap.plans.joins import join_on
from tablegap.plans.limits import PIECE_ROWS
from tablegap.plans.scans import RunningAggregate, add_running_aggregates
from tablegap.plans.staging import row_count, stage, union_all
from tablegap.plans.tasks import GroupBatch, apply_per_group

# Exact matches are not paired up front: under a threshold, either row may be another row's only candidate.
_GROUP_KEYS = ["x", "measure", "is_a", "scope"]
_LANE_KEYS = ["x", "band", "way", "scope"]

# Bands are this many positions narrower than the matching radius to allow for rounding error.
_ROUNDING_MARGIN = 16


def match_within_threshold(
    rows: DataFrame, threshold: float, epsilon: float | None = None
) -> DataFrame:
    """Return the optimal pairs of staged `rows` below `threshold` as `scope`, `id_a`, `id_b` and `distance`.

    If `epsilon` is set, each independent subproblem that fits in a task is solved by auction to that precision instead.
    """
    positioned = assign_positions(rows).filter(
        "true" if threshold > 0.5 else "x IS NOT NULL"
    )
    surplus = F.expr("sum(if(is_a, 1, -1)) AS surplus")
    groups = stage(positioned.groupBy(*_GROUP_KEYS, "y", "scale").agg(surplus))
    quotas = []
    if epsilon is not None:
        problem_keys = ["scope"] if threshold > 0.5 else ["x", "scope"]
        small_groups, groups = split_groups_by_size(
            groups, problem_keys, PIECE_ROWS.of(rows)
        )
        problems = with_line_columns(small_groups).withColumn(
            "problem", node_key(*problem_keys)
        )
        run_auction = partial(
            _bid_in_task, step=max(int(UNIT * epsilon), 1), threshold=threshold
        )
        solved = apply_per_group(
            problems,
            "problem",
            _GROUP_KEYS,
            run_auction,
            "traded long, crossed long",
            row_count(rows),
        )
        quotas.append(
            solved.selectExpr(
                *_GROUP_KEYS, "abs(traded) AS used", "abs(crossed) AS crossing"
            )
        )
    if groups is not None:
        flows = min_cost_flow(build_threshold_network(groups, threshold)).filter(
            "member IS NOT NULL AND flow > 0"
        )
        totals = F.expr("sum(flow) AS used"), F.expr(
            "sum(if(crosses, flow, 0)) AS crossing"
        )
        quotas.append(
            flows.groupBy("member").agg(*totals).select("member.*", "used", "crossing")
        )
    return pair_in_order(
        positioned, union_all(quotas), _GROUP_KEYS, row_count(rows)
    ).filter(F.col("distance") < threshold)


def max_matching_measure(
    measure: np.ndarray,
    scale: np.ndarray,
    same_key: np.ndarray | bool,
    threshold: float,
) -> np.ndarray:
    """For each measure, return the largest value at a distance below `threshold`, as computed in double precision.

    If even an equal value fails the threshold, the result is less than the input measure. Uses binary search over the
    bit patterns of doubles, which sort in numeric order once the negative ones are reflected.
    """

    def reflect_negatives(bits: np.ndarray) -> np.ndarray:
        return np.where(bits < 0, np.iinfo(np.int64).min - np.minimum(bits, 0), bits)

    low = reflect_negatives(measure.view(np.int64)) - 1
    high = np.full(len(measure), np.inf).view(np.int64)
    for _ in range(64):
        mid = (low >> 1) + (high >> 1) + (low & high & 1)
        with np.errstate(over="ignore"):
            scaled_diff = abs(reflect_negatives(mid).view(float) - measure) / scale
        is_close = np.where(same_key, scaled_diff, (1 + scaled_diff) / 2) < threshold
        low = np.where(is_close, mid, low)
        high = np.where(is_close, high, mid)
    return reflect_negatives(low).view(float)


def _bid_in_task(pack: GroupBatch, step: int, threshold: float) -> list[np.ndarray]:
    def get_match_bound(rows: np.ndarray, direction: int, same_key: bool) -> np.ndarray:
        return direction * max_matching_measure(
            direction * pack["measure"][rows], pack["scale"][rows], same_key, threshold
        )

    return bid_within_reach(pack, step, get_match_bound)


def _build_lane_connections(groups: DataFrame, threshold: float) -> DataFrame:
    """Compute where each `member` enters or exits each lane, and its `fee`. `way` is the direction, or 0 if two-way."""

    @F.arrow_udf("double")
    def max_measure_udf(
        measure: pa.Array, scale: pa.Array, same_key: pa.Array
    ) -> pa.Array:
        return pa.array(
            max_matching_measure(
                measure.to_numpy(),
                scale.to_numpy(),
                same_key.to_numpy(False),
                threshold,
            )
        )

    key_width, common_width = (
        max(int(radius * POSITIONS) - _ROUNDING_MARGIN, 1)
        for radius in (threshold, 2 * threshold - 1)
    )
    members = groups.withColumn("member", F.struct(*_GROUP_KEYS))
    member_directions = (
        expand_to_key_and_common_lines(members) if threshold > 0.5 else members
    ).selectExpr(
        "*",
        f"if(x IS NULL, {common_width}L, {key_width}L) AS width",
        "if(x IS NULL, 1, 2) AS slope",
        "explode(array(-1, 0, 1)) AS way",
    )
    last_band = (
        f"(y + 2 * width + way * (width + {2 * _ROUNDING_MARGIN})) div width - 2"
    )
    bands = f"if(is_a AND way != 0, sequence(y div width + way, {last_band}), array(y div width))"
    match_bound = max_measure_udf(F.expr("way * measure"), "scale", F.isnotnull("x"))
    position = (
        F.when(F.expr("way = 0"), F.col("y"))
        .when(F.col("is_a"), -match_bound)
        .otherwise(F.expr("-way * measure"))
    )
    near_edge = "(band + int(way < 0)) * width"
    return member_directions.withColumn("band", F.explode(F.expr(bands))).select(
        *_LANE_KEYS,
        *("member", "surplus", "slope", "y"),
        F.expr("NOT is_a AS is_b"),
        position.alias("at"),
        F.expr(
            f"if(is_a, 1, -1) * way * slope * ({near_edge} - y) + if(x IS NULL AND is_a, {CROSSING_COST}, 0) AS fee"
        ),
    )


def build_threshold_network(groups: DataFrame, threshold: float) -> DataFrame:
    """Build arcs connecting exactly the pairs of staged `groups` below `threshold`, with their distance as path cost."""
    connections = stage(_build_lane_connections(groups, threshold))
    shared_lanes = (
        connections.groupBy(*_LANE_KEYS)
        .agg(F.expr("any(is_b) AND NOT every(is_b) AS is_shared"))
        .filter("is_shared")
    )
    # On a directed lane, A rows enter at the junction of the next B row.
    adds_junction = "way = 0 OR is_b"
    aggs = {
        "opened": RunningAggregate("sum", f"int({adds_junction})"),
        "next_y": RunningAggregate("min", "y", backward=True, skip_own=True),
    }
    lanes = join_on(connections, shared_lanes, _LANE_KEYS, "left_semi")
    nodes = add_running_aggregates(
        lanes, _LANE_KEYS, ["at", "is_b", "member"], row_count(connections), **aggs
    ).withColumns(
        {
            "node": node_key("member"),
            "junction": node_key("x", "band", "way", f"opened - int({adds_junction})"),
            "onward": F.when(
                F.expr(f"({adds_junction}) AND next_y IS NOT NULL"),
                node_key("x", "band", "way", "opened"),
            ),
            "length": F.expr("if(way = 0, slope * (next_y - y), 0)"),
        }
    )
    arcs = nodes.selectExpr(
        "scope",
        "x IS NULL AS crosses",
        """stack(3, if(is_b, junction, node), if(is_b, node, junction), fee,    surplus, member,
                    junction,                 onward,                   length, 0L,      NULL,
                    if(way = 0, onward, NULL), junction,                length, 0L,      NULL)
           AS (src, dst, cost, supply, member)""",
    ).dropna(subset=["src", "dst"])
    supplies = {
        "src_supply": F.expr("greatest(supply, 0)"),
        "dst_supply": F.expr("least(supply, 0)"),
    }
    return (
        arcs.withColumns(supplies)
        .drop("supply")
        .withColumn("capacity", F.expr(MEMBER_CAPACITY))
    )
