"""Presolve multi-column matching: use value counts alone to find pairs that can be fixed without losing optimality.

Suppose a is matched with b', and a' with b. Swap the matches so that a pairs with b, and a' with b'.
For any a' and b', even if they are absent, each column changes the total cost as follows:

- A value exclusive to a and b saves a full column, and any other value they share adds no cost.
- If their values differ, each adds at most one column of cost, and only if it also occurs in the other table.
- Two numeric values add at most twice their difference. If one is null, the other adds at most one column.

If the savings cover the added cost, the pair is *forced*. Removing pairs only lowers value counts, so all disjoint
forced pairs can be removed at once, and the next pass finds more. This requires all pairs to be allowed (no threshold).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.functions.distances import differing_count
from tablegap.functions.keys import key_halves
from tablegap.graph.links import (
    ENDPOINT_COLUMNS,
    explode_endpoints,
    with_node_attributes,
)
from tablegap.operators.pools import ColumnLayout
from tablegap.plans.groups import reduce_iteratively
from tablegap.plans.joins import join_on
from tablegap.plans.scans import top_k_per_key
from tablegap.plans.staging import stage

_VALUE_KEYS = ["scope", "position", "value"]


def extract_forced_pairs(
    groups: DataFrame, layout: ColumnLayout
) -> tuple[list[DataFrame], DataFrame]:
    """Split `groups` (see `pools`) into DataFrames of forced `pairs` with their unit `cost`, and the remaining groups.

    Passes repeat while they make enough progress, regardless of input size. The forced pairs plus an optimal matching
    of the remaining groups form an optimal matching.
    """
    if not layout.categories:
        return [], groups
    return reduce_iteratively(
        groups, [], lambda remaining: _run_presolve_pass(remaining, layout), down_to=0
    )


def _run_presolve_pass(
    groups: DataFrame, layout: ColumnLayout
) -> tuple[DataFrame, DataFrame]:
    candidates = (
        _find_exclusive_value_pairs(groups, layout)
        .withColumn("saving", F.expr(_min_saving_sql(layout)))
        .filter("saving >= 0")
    )
    for endpoint in ENDPOINT_COLUMNS:
        candidates = top_k_per_key(
            candidates, [endpoint], [F.desc("saving"), *ENDPOINT_COLUMNS], 1
        )
    forced = stage(
        candidates.selectExpr(
            *ENDPOINT_COLUMNS,
            "least(src_supply, -dst_supply) AS pairs",
            layout.pair_cost(),
        )
    )
    remaining = join_on(
        groups, explode_endpoints(forced, sent=("pairs", "-pairs")), ["node"], "left"
    )
    return forced, remaining.withColumn(
        "supply", F.expr("supply - coalesce(sent, 0)")
    ).filter("supply != 0").drop("sent")


def _find_exclusive_value_pairs(groups: DataFrame, layout: ColumnLayout) -> DataFrame:
    """Find pairs of groups that share exclusive values (counted in `private`), at most one pair per group and column.

    Each endpoint includes its `supply`, its `values`, and how many of them also occur in the other table (`shared`).
    """
    keys = F.array(*map(key_halves, layout.categories))
    node_values = groups.select(
        "scope", "node", "is_a", F.posexplode(keys).alias("position", "value")
    )
    shared_values = stage(
        node_values.groupBy(*_VALUE_KEYS)
        .agg(
            F.expr("count(*) AS holders"),
            F.expr("max(if(is_a, node, NULL)) AS src"),
            F.expr("max(if(is_a, NULL, node)) AS dst"),
        )
        .dropna(subset=list(ENDPOINT_COLUMNS))
    )
    shared_counts = (
        join_on(node_values, shared_values, _VALUE_KEYS, "left_semi")
        .groupBy("node")
        .agg(F.expr("count(*) AS shared"))
    )
    node_attrs = groups.select(
        "node", "supply", F.struct(*layout.columns).alias("values")
    ).join(shared_counts, "node")
    pairs = (
        shared_values.filter("holders = 2")
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(F.expr("count(*) AS private"))
    )
    return with_node_attributes(pairs, node_attrs, "supply", "values", "shared")


def _min_saving_sql(layout: ColumnLayout) -> str:
    """Return SQL for a lower bound on the grid steps saved by pairing two endpoints, whatever their previous matches."""
    categorical_pairs, numeric_pairs = (
        [(f"src_values.{name}", f"dst_values.{name}") for name in cols]
        for cols in (layout.categories, layout.numbers)
    )
    equal_count = (
        f"({len(categorical_pairs)} - ({differing_count(*categorical_pairs)}))"
    )
    categorical_saving = f"(private - (src_shared - {equal_count}) - (dst_shared - {equal_count})) * {layout.steps}L"
    numeric_penalties = (
        f"coalesce(2 * abs({left} - {right}), if(coalesce({left}, {right}) IS NULL, 0, {layout.steps}L))"
        for left, right in numeric_pairs
    )
    return " - ".join([categorical_saving, *numeric_penalties])
