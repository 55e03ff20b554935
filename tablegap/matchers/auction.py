"""Auction algorithm for bipartite matching (Bertsekas 1988): each `id_a` bids for its most profitable `id_b`.

An edge's net value is 1 - distance minus the price of its `id_b`. The final prices certify
the quality of the matching and can be verified with a single join.

For large inputs, preprocessing computes a *reserve* for each ID: a lower bound on its profit or
price. Edges whose gain cannot cover both reserves are pruned, splitting the graph into many small
components that are solved in parallel on the residual gains. Components still too large for one
task use partitioned bidding under the same rules (see `auction_halls`).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.graph.components import solve_components
from tablegap.graph.links import (
    ENDPOINT_COLUMNS,
    explode_endpoints,
    node_values,
    with_node_attributes,
)
from tablegap.graph.market import UNIT
from tablegap.matchers.auction_halls import run_partitioned_bidding
from tablegap.matchers.bounds import OPPOSITE_SIDE
from tablegap.matchers.edge_table import (
    EDGE_COLUMNS,
    clean_edges,
    build_solver_links,
    problem_size,
    scoped_edges,
)
from tablegap.matchers.optimal import with_gain
from tablegap.matchers.parcels import Turn, prune_edges_iteratively, join_outcomes
from tablegap.operators.sides import unpack_scope
from tablegap.plans.groups import has_group_over
from tablegap.plans.joins import join_on
from tablegap.plans.limits import PIECE_ROWS
from tablegap.plans.scans import top_k_per_key
from tablegap.plans.staging import LoopState, stage, union_all
from tablegap.plans.tasks import GroupBatch

# Each epsilon-scaling phase divides the bid increment by this factor and resumes from the previous prices.
_EPSILON_SCALING_FACTOR = 6

# Reserves are quantized to integer ticks, since smaller numbers greatly reduce shuffle size.
_TICK = UNIT // 50_000
_GAIN_IN_TICKS = f"(gain + {_TICK - 1}) div {_TICK}"

# Keep reserves this many ticks below the guaranteed payoff, so a small enough bid increment always matches every ID
# that has a reserve. Two of the ticks compensate for rounding the gains.
_RESERVE_MARGIN = UNIT // 500 // _TICK + 2


class BoundedMatching(NamedTuple):
    """A matching, its distance, and a lower bound on the optimal distance."""

    matches: DataFrame
    distance: float
    lower_bound: float


def auction_prices(
    edges: DataFrame, epsilon: float | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per `id_b` with its `price` and, if matched, the winning `id_a` and `distance`.

    No bidder can gain more than `epsilon` by switching, and unmatched IDs have a price of zero, so the
    score is within `epsilon` of optimal. `epsilon` defaults to 1 / (n + 1) for n IDs per side.
    """
    if epsilon is not None and epsilon <= 0:
        raise ValueError("epsilon must be positive.")
    edges = stage(with_gain(scoped_edges(edges, by)))
    step = max(int(UNIT * (epsilon or 1 / (problem_size(edges) + 1))) - 2, 1)
    solution = solve_components(
        build_solver_links(filter_contested_edges(edges)),
        partial(_run_local_auction, final_step=step),
        "owned boolean, price long",
        partial(_run_distributed_auction, final_step=step),
    )
    item_rows = union_all(
        [edges.select("id_b", "scope"), solution.where("owned")], pad=True
    )
    prices = item_rows.groupBy("id_b", "scope").agg(
        F.expr(f"coalesce(max(price + dst_reserve), 0) / {UNIT} AS price"),
        F.expr("max(id_a) AS id_a"),
        F.expr("max(distance) AS distance"),
    )
    return unpack_scope(prices, by)


def auction_matching(
    edges: DataFrame, epsilon: float | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return the matched pairs from `auction_prices`."""
    return (
        auction_prices(edges, epsilon, by)
        .where("id_a IS NOT NULL")
        .select(*by, *EDGE_COLUMNS)
    )


def approximate_matching(edges: DataFrame, tolerance: float = 0.01) -> BoundedMatching:
    """Run parallel bidding rounds for all unmatched IDs until the duality gap is within `tolerance`.

    The number of rounds depends on the tolerance, not on table or component size, because
    stopping early skips the few long price wars that an exact solution has to resolve.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be positive.")
    edges = stage(clean_edges(edges))
    size = max(problem_size(edges), 1)
    assignments = edges.limit(0).withColumn("price", F.lit(0.0))
    state, lower_bound = LoopState(), 0.0
    while True:
        round_result = state.save(
            _run_bidding_round(edges, assignments, 0.9 * tolerance)
        )
        assignments = round_result.where("id_a IS NOT NULL").drop("worth")
        total_gain, dual_bound = round_result.selectExpr(
            "coalesce(sum(1 - distance), 0)", "coalesce(sum(worth), 0)"
        ).first()
        distance = 1 - total_gain / size
        lower_bound = max(lower_bound, 1 - dual_bound / size)
        if distance - lower_bound <= tolerance:
            return BoundedMatching(
                assignments.select(*EDGE_COLUMNS), distance, min(lower_bound, distance)
            )


def _run_bidding_round(
    edges: DataFrame, assignments: DataFrame, step: float
) -> DataFrame:
    """Return updated assignments and prices. `worth` sums to the previous prices plus all bidders' best net values."""
    priced = join_on(edges, assignments.select("id_b", "price"), ["id_b"], "left")
    profitable = priced.selectExpr(
        *EDGE_COLUMNS, "1 - distance - coalesce(price, 0) AS value"
    ).where("value > 0")
    best_options = (
        top_k_per_key(
            profitable,
            ["id_a"],
            [F.desc("value"), F.xxhash64("id_a", "id_b"), "id_b"],
            2,
        )
        .groupBy("id_a")
        .agg(
            F.expr("min_by(id_b, place) AS id_b"),
            F.expr("min_by(distance, place) AS distance"),
            F.expr("max(value) AS worth"),
            F.expr("max(if(place = 2, value, 0)) AS runner_up"),
        )
    )
    bids = best_options.join(
        assignments.selectExpr("id_a", "true AS served"), "id_a", "left"
    ).selectExpr(
        *EDGE_COLUMNS,
        f"if(served, NULL, 1 - distance - greatest(runner_up - {step}D, 0)) AS price",
        "worth",
    )
    return (
        bids.unionByName(assignments.withColumn("worth", F.col("price")))
        .groupBy("id_b")
        .agg(
            F.expr(
                "max(if(price IS NULL, NULL, struct(price, id_a, distance))) AS winner"
            ),
            F.expr("sum(worth) AS worth"),
        )
        .select("id_b", "winner.*", "worth")
    )


def filter_contested_edges(edges: DataFrame) -> DataFrame:
    """Return the edges that cover their `src_reserve` and `dst_reserve`, with both subtracted from `gain`."""
    edges = stage(edges)
    if not has_group_over(edges, ["scope"], PIECE_ROWS.of(edges)):
        return edges.selectExpr("*", "0L AS src_reserve", "0L AS dst_reserve")
    initial_phase, *phases = _build_reserve_phases()
    _, remaining = prune_edges_iteratively(
        edges, initial_phase, phases, gain=_GAIN_IN_TICKS, dst_reserve="0"
    )
    rescaled_columns = {
        "gain": F.expr(f"gain - ({_GAIN_IN_TICKS} - ticks_left) * {_TICK}"),
        "src_reserve": F.expr(
            f"({_GAIN_IN_TICKS} - ticks_left - dst_reserve) * {_TICK}"
        ),
        "dst_reserve": F.expr(f"dst_reserve * {_TICK}"),
    }
    return join_outcomes(
        edges, remaining, ticks_left="gain", dst_reserve="dst_reserve"
    ).withColumns(rescaled_columns)


def _build_reserve_phases() -> list[Turn]:
    """Build the phases that move edge gain into endpoint reserves and prune edges with no residual gain.

    Bidder-optimal and seller-optimal prices both clear the market, as does their mean. A reserve is a lower bound on
    an ID's payoff at the mean prices. After the initial phase, each round takes and returns edges with `most_a`, the
    maximum gain among the other edges of the same `id_a`.
    """

    def compute_net_gains(
        edges: pd.DataFrame, **cost_columns: str | None
    ) -> dict[str, pd.Series]:
        return {
            bound: edges["gain"] - (edges[column] if column else 0)
            for bound, column in cost_columns.items()
        }

    def compute_payoff_bounds(edges: pd.DataFrame, side: str) -> dict[str, pd.Series]:
        best_case = edges["gain"] - edges[f"most_{OPPOSITE_SIDE[side]}"]
        return {
            "at_best": best_case,
            "at_worst": np.minimum(best_case, edges[f"least_{side}"]),
        }

    def compute_reserve_delta(edges: pd.DataFrame, side: str) -> pd.Series:
        mean = (
            sum(
                np.maximum(edges[name], bound)
                for name, bound in compute_payoff_bounds(edges, side).items()
            )
            // 2
        )
        return np.maximum(mean - _RESERVE_MARGIN, 0)

    def apply_reserves(edges: pd.DataFrame) -> pd.DataFrame:
        gain = edges["gain"] - compute_reserve_delta(edges, "a") - edges["raised_b"]
        updated = edges.assign(
            gain=gain, dst_reserve=edges["dst_reserve"] + edges["raised_b"]
        )
        return updated.assign(
            most_a=np.maximum(edges["most_a"] - compute_reserve_delta(edges, "a"), 0)
        )[gain > 0]

    base_columns = ["gain", "dst_reserve"]
    return [
        Turn("a", partial(compute_net_gains, most_a=None), [*base_columns, "most_a"]),
        Turn(
            "b",
            partial(compute_net_gains, most_b=None, least_b="most_a"),
            [*base_columns, "most_b", "least_b"],
        ),
        Turn(
            "a",
            partial(compute_net_gains, most_a="least_b", least_a="most_b"),
            [*base_columns, "most_a", "least_a", "least_b"],
        ),
        Turn(
            "b",
            lambda edges: compute_payoff_bounds(edges, "b")
            | compute_net_gains(edges, most_b="least_a"),
            [*base_columns, "least_a", "most_b", "raised_b"],
            lambda edges: edges.assign(raised_b=compute_reserve_delta(edges, "b")),
        ),
        Turn(
            "a",
            lambda edges: compute_payoff_bounds(edges, "a")
            | compute_net_gains(edges, most_a="raised_b"),
            [*base_columns, "most_a"],
            apply_reserves,
        ),
    ]


def _iter_bid_steps(final_step: int) -> Iterator[int]:
    """Yield decreasing bid increments to `final_step`, then on to 1 in case an ID with a reserve is still unmatched."""
    step = UNIT + final_step
    while step > 1:
        step = max(
            step // _EPSILON_SCALING_FACTOR, final_step if step > final_step else 1
        )
        yield step


def _run_local_auction(
    pack: GroupBatch, final_step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run an in-memory auction with epsilon scaling, using reverse bidding for unmatched items with a nonzero price.

    A node's `payoff` is its profit if it is a bidder, or its price if it is an item.
    """
    endpoints = pack.codes(*ENDPOINT_COLUMNS)
    gains = pack["gain"]
    adjacency = defaultdict(list)
    for bidder, item, gain in zip(*endpoints.tolist(), gains.tolist()):
        adjacency[bidder].append((item, gain))
        adjacency[item].append((bidder, gain))
    payoff = [0] * len(adjacency)
    partner = [-1] * len(adjacency)
    has_reserve = node_values(pack, endpoints, "reserve") > 0
    for step in _iter_bid_steps(final_step):
        active_bidders = np.unique(
            endpoints[0][np.array(payoff)[endpoints].sum(axis=0) < gains - step]
        ).tolist()
        _bid_until_converged(active_bidders, adjacency, payoff, partner, step)
        unmatched_items = [
            node for node in adjacency if partner[node] < 0 and payoff[node]
        ]
        _bid_until_converged(unmatched_items, adjacency, payoff, partner, step)
        if step <= final_step and -1 not in np.array(partner)[has_reserve]:
            break
    return (
        np.array(partner)[endpoints[0]] == endpoints[1],
        np.array(payoff)[endpoints[1]],
    )


def _bid_until_converged(
    queue: list, adjacency: dict, payoff: list, partner: list, step: int
) -> None:
    """Unmatch the queued nodes and process their bids, enqueuing any node that is outbid."""
    for node in queue:
        if partner[node] >= 0:
            partner[partner[node]] = -1
    for node in queue:
        best = second_best = 0
        for neighbour, gain in adjacency[node]:
            if (value := gain - payoff[neighbour]) > best:
                best, second_best, best_neighbour = value, best, neighbour
            elif value > second_best:
                second_best = value
        payoff[node], partner[node] = max(second_best - step, 0), -1
        if best > 0:
            payoff[best_neighbour] += best - payoff[node]
            if partner[best_neighbour] >= 0:
                queue.append(partner[best_neighbour])
            partner[node], partner[best_neighbour] = best_neighbour, node


def _run_distributed_auction(links: DataFrame, final_step: int) -> DataFrame:
    """Run the distributed equivalent of `_run_local_auction`."""
    edges = links.select(*ENDPOINT_COLUMNS, "gain")
    state = LoopState()
    nodes_with_reserve = explode_endpoints(
        links, reserve=("src_reserve", "dst_reserve")
    ).where("reserve > 0")
    assignments = edges.selectExpr(
        *ENDPOINT_COLUMNS, "0L AS src_share", "0L AS dst_share"
    ).limit(0)
    for step in _iter_bid_steps(final_step):
        payoffs = explode_endpoints(assignments, share=("src_share", "dst_share"))
        slackness_violations = (
            with_node_attributes(edges, payoffs, "share")
            .fillna(0)
            .where(f"src_share + dst_share < gain - {step}")
        )
        active_bidders = slackness_violations.selectExpr(
            "src", "true AS leaves"
        ).distinct()
        updated = assignments.join(active_bidders, "src", "left").withColumn(
            "src", F.expr("if(leaves, NULL, src)")
        )
        assignments = state.save(
            union_all([updated, active_bidders], pad=True).drop("leaves")
        )
        for buyer_column, seller_column in (ENDPOINT_COLUMNS, ENDPOINT_COLUMNS[::-1]):
            assignments = run_partitioned_bidding(
                edges, assignments, buyer_column, seller_column, step
            )
        if (
            step <= final_step
            and nodes_with_reserve.join(
                explode_endpoints(assignments), "node", "left_anti"
            ).isEmpty()
        ):
            break
    return links.join(
        assignments.selectExpr(
            *ENDPOINT_COLUMNS, "true AS owned", "dst_share AS price"
        ),
        list(ENDPOINT_COLUMNS),
        "left",
    )
