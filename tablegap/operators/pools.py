"""Find similar rows across many columns without a cross join.

The input consists of *groups* of identical rows from one side: `scope`, `is_a`, the compared columns,
a `node` key and the signed row count `supply`. A group belongs to one *pool* for each set of columns
that can be masked (ignored), keyed by its remaining values, so two groups share a pool if and only if
they agree on all of its unmasked columns. Small pools are expanded into pairs directly. A large pool
becomes a junction in a flow network instead, which keeps its cost linear in the number of members.

The number of column subsets is exponential, so pools are refined a few columns at a time, and only
those that are still large and contain both sides are refined further.
"""

import math
from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.functions.distances import differing_count
from tablegap.functions.keys import key_halves, node_key, set_key
from tablegap.graph.market import UNIT
from tablegap.plans.joins import Join, join_on, pair_join
from tablegap.plans.limits import PIECE_ROWS
from tablegap.plans.staging import row_count, stage, union_all

ARC_COLUMNS = ["scope", "src", "dst", "src_supply", "dst_supply"]

# Maximum sub-pools per pool in one refinement step, which determines how many columns the step covers.
_SPLITS_PER_STEP = 40

# Maximum pairs per member to enumerate: as candidates to verify, and as arcs to keep.
_CANDIDATES_PER_MEMBER = 16
_ARCS_PER_MEMBER = 2


class ColumnLayout(NamedTuple):
    """The compared columns. `numbers` hold grid coordinates, where `steps` grid steps equal a full mismatch."""

    categories: Sequence[str]
    numbers: Sequence[str] = ()
    steps: int = 1

    @property
    def columns(self) -> list[str]:
        return [*self.categories, *self.numbers]

    def cost(self, masked_count: str, start: str = "", end: str = "") -> str:
        """Return SQL for the flow cost of `masked_count` columns plus the L1 distance between two coordinate arrays."""
        diffs = [
            f"coalesce(abs({start}[{axis}] - {end}[{axis}]), 0)"
            for axis in range(len(self.numbers))
        ]
        step_cost = UNIT // len(self.columns) // self.steps
        return f"({' + '.join([f'({masked_count}) * {self.steps}L', *diffs])}) * {step_cost} AS cost"

    def given_up(self) -> str:
        """Return SQL counting the unequal categorical and null numeric columns of `src_values` and `dst_values`."""
        pairs = [(f"src_values.{name}", f"dst_values.{name}") for name in self.columns]
        categorical_pairs = pairs[: len(self.categories)]
        numeric_pairs = pairs[len(self.categories) :]
        null_flags = [
            f"int({left} IS NULL OR {right} IS NULL)" for left, right in numeric_pairs
        ]
        return " + ".join(
            [
                differing_count(*categorical_pairs) if categorical_pairs else "0",
                *null_flags,
            ]
        )

    def pair_cost(self) -> str:
        """Return SQL for the flow cost from `src_values` to `dst_values`."""
        start, end = (
            _point_array_sql([f"{endpoint}_values.{name}" for name in self.numbers])
            for endpoint in ("src", "dst")
        )
        return self.cost(self.given_up(), start, end)


def find_pairs_by_blocking(
    groups: DataFrame, columns: Sequence[str], max_differing: int
) -> tuple[DataFrame, DataFrame]:
    """Return the pairs within `max_differing` columns from small blocks, and the groups in oversized blocks.

    Columns are split into `max_differing + 1` blocking keys, so a qualifying pair agrees on at least one.
    This needs far fewer keys per row than pooling, but skips skewed keys: any missed pair is among the returned groups.
    """
    num_blocks = max_differing + 1
    blocking_keys = [
        F.xxhash64(F.lit(block), *columns[block::num_blocks])
        for block in range(num_blocks)
    ]
    members = _filter_shared_pools(
        groups.withColumn("pool", F.explode(F.array(*blocking_keys))),
        _CANDIDATES_PER_MEMBER,
    )
    skewed_groups = groups.join(members.filter("large"), "node", "left_semi")
    return _verify_candidate_pairs(
        members.filter("NOT large"), ColumnLayout(columns), max_differing
    ), stage(skewed_groups)


def find_pairs_by_pooling(
    groups: DataFrame, columns: Sequence[str], max_differing: int
) -> DataFrame:
    """Return all pairs within `max_differing` columns, possibly with duplicates. Generates few false candidates."""
    layout = ColumnLayout(columns)
    small_pools, large_pools = _grow_pools(
        groups, layout, min(max_differing, len(columns)), max_differing
    )
    return _verify_candidate_pairs(
        small_pools.unionByName(large_pools), layout, max_differing, pair_join
    )


def build_pool_network(
    groups: DataFrame, layout: ColumnLayout, max_masked: int
) -> DataFrame:
    """Build arcs such that the shortest-path cost between two groups equals their distance."""
    # With numeric columns, a junction needs many arcs per member. In a large table, these add up over mid-sized pools.
    is_costly = layout.numbers and row_count(groups) > PIECE_ROWS.of(groups)
    pairs_per_member = _CANDIDATES_PER_MEMBER if is_costly else _ARCS_PER_MEMBER
    small_pools, large_pools = _grow_pools(
        groups, layout, 0, max_masked, pairs_per_member
    )
    direct_arcs = _verify_candidate_pairs(small_pools, layout, max_masked).drop(
        "differing"
    )
    return direct_arcs.unionByName(
        _build_junction_arcs(large_pools.drop(*layout.columns), layout)
    )


def _grow_pools(
    groups: DataFrame,
    layout: ColumnLayout,
    min_masked: int,
    max_masked: int,
    pairs_per_member: int = _ARCS_PER_MEMBER,
) -> tuple[DataFrame, DataFrame]:
    """Refine pools and return the members of those that became small, and of those still large after the last column.

    The latter have a masked column count (`given_up`) between `min_masked` and `max_masked`.
    """

    def count_splits(num_cols: int) -> int:
        return sum(math.comb(num_cols, size) for size in range(max_masked + 1))

    batch_size = max(
        num_cols
        for num_cols in range(1, _SPLITS_PER_STEP)
        if count_splits(num_cols) <= _SPLITS_PER_STEP
    )
    small_pools = []
    large_pools = groups.selectExpr(
        "*",
        "struct(0L, 0L) AS pool",
        "0 AS given_up",
        f"{_point_array_sql([])} AS point",
    )
    for start in range(0, len(layout.columns), batch_size):
        batch = layout.columns[start : start + batch_size]
        remaining = layout.columns[start + batch_size :]
        refined = _split_pools(large_pools, layout, batch, max_masked).filter(
            f"given_up BETWEEN {min_masked - len(remaining)} AND {max_masked}"
        )
        members = stage(_filter_shared_pools(refined, pairs_per_member))
        small_pools.append(members.filter("NOT large").drop("large"))
        large_pools = members.filter("large").drop("large")
    return union_all(small_pools), large_pools


def _split_pools(
    members: DataFrame, layout: ColumnLayout, columns: Sequence[str], max_masked: int
) -> DataFrame:
    """Explode each member into one row per mask of `columns`, appending its unmasked numeric values to `point`."""
    bits = {name: 1 << position for position, name in enumerate(columns)}
    categorical_cols, numeric_cols = (
        [name for name in cols if name in bits]
        for cols in (layout.categories, layout.numbers)
    )
    masks = [
        f"{sum(subset)}L"
        for size in range(max_masked + 1)
        for subset in combinations(bits.values(), size)
    ]

    def apply_mask(name: str, value: str) -> str:
        return f"if(mask & {bits[name]}L = 0, {value}, NULL)"

    hash_exprs = (
        f"xxhash64({', '.join([f'pool.{field}', 'mask', *(apply_mask(name, f'key_{name}.{half}') for name in categorical_cols)])})"
        for field, half in (("col1", "high"), ("col2", "low"))
    )
    not_null_checks = [
        "true",
        *(
            f"{apply_mask(name, f'{name} IS NULL')} IS NOT TRUE"
            for name in numeric_cols
        ),
    ]
    updates = {
        "pool": f"struct({', '.join(hash_exprs)})",
        "given_up": "given_up + bit_count(mask)",
        "point": f"concat(point, {_point_array_sql([apply_mask(name, name) for name in numeric_cols])})",
    }
    return (
        members.withColumns(
            {f"key_{name}": key_halves(name) for name in categorical_cols}
        )
        .withColumn("mask", F.expr(f"explode(array({', '.join(masks)}))"))
        .filter(" AND ".join(not_null_checks))
        .selectExpr(
            *[f"{updates.get(name, name)} AS {name}" for name in members.columns]
        )
    )


def _point_array_sql(coordinates: Sequence[str]) -> str:
    return f"cast(array({', '.join(coordinates)}) AS array<long>)"


def _filter_shared_pools(members: DataFrame, pairs_per_member: int) -> DataFrame:
    """Keep pools with members from both sides, and flag those with too many pairs to enumerate as `large`."""
    shared_pools = (
        members.groupBy("pool")
        .agg(
            F.expr("double(count_if(is_a)) AS of_a"),
            F.expr("count_if(NOT is_a) AS of_b"),
        )
        .filter("of_a * of_b > 0")
        .selectExpr(
            "pool", f"of_a * of_b > {pairs_per_member} * (of_a + of_b) AS large"
        )
    )
    # Force a sort-merge join: the planner's size estimate ignores the explode, so it might broadcast the exploded rows.
    return members.join(stage(shared_pools).hint("merge"), "pool")


def _verify_candidate_pairs(
    members: DataFrame, layout: ColumnLayout, max_differing: int, join: Join = join_on
) -> DataFrame:
    """Return the pairs in each pool with at most `max_differing` differing columns, along with their `cost`."""
    members = members.withColumn("values", F.struct(*layout.columns))
    src_df, dst_df = (
        members.filter(condition).selectExpr(
            "pool",
            "scope",
            f"node AS {endpoint}",
            f"supply AS {endpoint}_supply",
            f"`values` AS {endpoint}_values",
        )
        for endpoint, condition in (("src", "is_a"), ("dst", "NOT is_a"))
    )
    pairs = join(src_df, dst_df.drop("scope"), ["pool"]).withColumn(
        "differing", F.expr(layout.given_up())
    )
    return pairs.filter(f"differing <= {max_differing}").selectExpr(
        *ARC_COLUMNS, "differing", layout.pair_cost()
    )


def _build_junction_arcs(members: DataFrame, layout: ColumnLayout) -> DataFrame:
    """Build arcs between members and junctions, directed from `near` (member side) to `far` for A, and reversed for B."""
    members = stage(members.withColumn("spot", node_key("pool", "is_a", "point")))
    return union_all(
        [
            *_build_arcs_to_points(members),
            _build_point_to_junction_arcs(members, layout),
        ],
        pad=True,
    ).selectExpr(
        "scope",
        "if(is_a, near, far) AS src",
        "if(is_a, far, near) AS dst",
        "greatest(supply, 0) AS src_supply",
        "least(supply, 0) AS dst_supply",
        "coalesce(cost, 0) AS cost",
    )


def _build_arcs_to_points(members: DataFrame) -> list[DataFrame]:
    """Route groups with the same point nodes (`spots`) through a shared `gate` node, so each needs only one arc."""
    gates = members.groupBy("node", "scope", "is_a", "supply").agg(
        set_key("spot").alias("spots")
    )
    gates = stage(gates.withColumn("gate", node_key("spots")))
    members_with_gate = members.join(gates.select("node", "gate"), "node")
    return [
        gates.selectExpr("scope", "is_a", "node AS near", "gate AS far", "supply"),
        members_with_gate.selectExpr(
            "scope", "is_a", "gate AS near", "spot AS far"
        ).distinct(),
    ]


def _build_point_to_junction_arcs(
    members: DataFrame, layout: ColumnLayout
) -> DataFrame:
    """Build arcs from each point node (`spot`) to the midpoint of each power-of-two interval containing it.

    Any two points have such a midpoint between them, so routing through it adds no cost.
    """
    arcs = members.select(
        "scope", "pool", "is_a", "given_up", "point", "spot"
    ).distinct()
    widths = [1 << level for level in range((4 * layout.steps).bit_length())]
    for axis in range(len(layout.numbers)):
        axis_midpoints = ", ".join(
            f"point[{axis}] div {width} * {width} + {width // 2}" for width in widths
        )
        arcs = arcs.withColumn(
            f"middle_{axis}",
            F.expr(f"explode(array_distinct(array({axis_midpoints})))"),
        )
    midpoint = _point_array_sql(
        [f"middle_{axis}" for axis in range(len(layout.numbers))]
    )
    cost = layout.cost("if(is_a, given_up, 0)", "point", midpoint)
    return arcs.withColumn("far", node_key("pool", midpoint)).selectExpr(
        "scope", "is_a", "spot AS near", "far", cost
    )
