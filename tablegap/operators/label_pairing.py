"""Label pairing strategies: dense for scopes with few labels, sparse for scopes with very many.

Both take `labels_df` (one staged row per `y`) and `cells_df` (one row per non-null `x` and its `y`),
each with the row counts `rows_a` and `rows_b`.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.functions.keys import node_key, set_key
from tablegap.graph.flow import min_cost_flow
from tablegap.graph.links import ENDPOINT_COLUMNS
from tablegap.graph.market import UNBOUNDED, UNIT, trading_nodes
from tablegap.graph.price_phases import clear_market
from tablegap.graph.price_search import Arcs
from tablegap.matchers.optimal import find_optimal_pairs
from tablegap.operators.label_ties import find_lexicographic_pairs
from tablegap.operators.pairing import pair_by_rank
from tablegap.operators.sides import sum_counts_by
from tablegap.plans.joins import Join, join_on, pair_join
from tablegap.plans.staging import row_count, stage, union_all
from tablegap.plans.tasks import GroupBatch, apply_per_group
from tablegap.roles import Ties

_PAIR_KEYS = ["label_from", "label_to", "scope"]
_MAPPING_COLUMNS = [
    "scope",
    "renamed_side",
    "label_from",
    "label_to",
    "paired",
    "overlap",
]

# A value is frequent if it would generate more than this many label pairs per label that contains it.
_FREQUENT_VALUE_PAIRS_PER_LABEL = 8


def count_shared_values(
    left_df: DataFrame, right_df: DataFrame, join_fn: Join = join_on
) -> DataFrame:
    """Count the `x` values shared by each `y` of `left_df` (`label_from`) and of `right_df` (`label_to`).

    If `left_df` has a `twins` column (the number of merged keys), each `x` is weighted by it.
    """
    pairs_df = join_fn(
        left_df.selectExpr(
            "scope",
            "x",
            "y AS label_from",
            "twins" if "twins" in left_df.columns else "1 AS twins",
        ),
        right_df.selectExpr("scope", "x", "y AS label_to"),
        ["x", "scope"],
    )
    return pairs_df.groupBy("scope", "label_from", "label_to").agg(
        F.expr("sum(twins) AS overlap")
    )


def _count_overlaps(cells_df: DataFrame, join_fn: Join = join_on) -> DataFrame:
    return count_shared_values(
        cells_df.filter("is_from"), cells_df.filter("is_to"), join_fn
    )


def pair_labels_dense(labels_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Count overlaps on the cluster, then solve each scope's small assignment problem in a single task."""
    overlaps_df = count_shared_values(
        cells_df.filter("rows_a > 0"), cells_df.filter("rows_b > 0")
    ).toDF("scope", "y", "other", "shared")
    key_columns = {
        "problem": node_key(),
        "src": node_key("y"),
        "dst": node_key("other"),
        "is_null": F.isnull("y"),
    }
    input_df = union_all(
        [labels_df.selectExpr("*", "y AS other"), overlaps_df], pad=True
    ).withColumns(key_columns)
    paired_df = apply_per_group(
        input_df.fillna(0, ["rows_a", "rows_b", "shared"]),
        "problem",
        ["is_null", "y"],
        _pair_in_task,
        f"renamed_side string, label_to {labels_df.schema['y'].dataType.simpleString()}, paired boolean, overlap long",
        row_count(labels_df),
    )
    return (
        paired_df.filter("renamed_side != ''")
        .withColumnRenamed("y", "label_from")
        .select(*_MAPPING_COLUMNS)
    )


def _pair_in_task(pack: GroupBatch) -> tuple:
    label_a, label_b = pack.codes(*ENDPOINT_COLUMNS)
    shared = pack["shared"]
    rows_a = pack["rows_a"]
    rows_b = pack["rows_b"]
    renamed_side = np.full(len(pack), "")
    matched_rows = np.full(len(pack), -1)
    overlap = np.zeros(len(pack), np.int64)
    for rows in np.split(
        np.arange(len(pack)), np.flatnonzero(np.diff(pack.codes("problem")[0])) + 1
    ):
        sources = rows[rows_a[rows] > 0]
        targets = rows[rows_b[rows] > 0]
        edges = rows[shared[rows] > 0]
        size = max(len(sources), len(targets))
        weights = np.zeros((size, size), np.int64)
        indices = label_a[sources].searchsorted(label_a[edges]), label_a[
            targets
        ].searchsorted(label_b[edges])
        weights[indices] = shared[edges]
        if swapped := rows_b[rows].sum() > rows_a[rows].sum():
            sources, targets, weights = targets, sources, weights.T
        assignment = _solve_lexicographic_assignment(weights)[: len(sources)]
        renamed_side[sources] = "b" if swapped else "a"
        matched_rows[sources] = np.r_[targets, np.full(size - len(targets), -1)][
            assignment
        ]
        overlap[sources] = weights[np.arange(len(sources)), assignment]
    return renamed_side, pack.take("y", matched_rows), matched_rows >= 0, overlap


def _solve_lexicographic_assignment(weights: np.ndarray) -> np.ndarray:
    """Return each row's column in the lexicographically smallest maximum-weight assignment."""
    size = len(weights)
    rows, columns = np.nonzero(weights)
    arcs = Arcs(
        rows,
        columns + size,
        UNIT - weights[rows, columns],
        np.full(len(rows), UNBOUNDED),
        0 * rows,
    )
    flow, prices = clear_market(arcs, trading_nodes(np.repeat([1, -1], size)))
    # An assignment is optimal if and only if all its entries are tight under the dual prices.
    is_tight = (
        prices[:size].clip(0)[:, None] + (UNIT - prices[size:]).clip(0) == weights
    )
    assignment = np.full(size, -1)
    assignment[rows[flow > 0]] = columns[flow > 0]
    assignment[assignment < 0] = np.setdiff1d(np.arange(size), assignment)
    for current_row in range(size):
        # Search alternating paths: a later row can release its column if it has a tight edge to another releasable one.
        parents = np.full(size, -1)
        queue = [current_row]
        unvisited = np.arange(size) > current_row
        for parent in queue:
            children = np.flatnonzero(unvisited & is_tight[:, assignment[parent]])
            parents[children], unvisited[children] = parent, False
            queue.extend(children.tolist())
        candidates = np.array(queue)[is_tight[current_row, assignment[queue]]]
        cycle = [candidates[assignment[candidates].argmin()]]
        while cycle[-1] != current_row:
            cycle.append(parents[cycle[-1]])
        assignment[cycle] = np.roll(assignment[cycle], -1)
    return assignment


def pair_labels_sparse(
    labels_df: DataFrame, cells_df: DataFrame, ties: Ties | str
) -> DataFrame:
    """Match overlapping labels as a sparse graph, then pair the remaining labels in ascending order."""
    sides_df = stage(
        sum_counts_by(labels_df).selectExpr(
            "scope", "if(rows_a >= rows_b, 'a', 'b') AS renamed_side"
        )
    )
    labels_df, cells_df = (
        join_on(df, sides_df, ["scope"]).selectExpr(
            *[name for name in df.columns if not name.startswith("rows_")],
            "if(renamed_side = 'a', rows_a, rows_b) > 0 AS is_from",
            "if(renamed_side = 'a', rows_b, rows_a) > 0 AS is_to",
        )
        for df in (labels_df, cells_df)
    )
    cells_df = stage(cells_df)
    matched_df = (
        _find_any_optimal_pairs(cells_df)
        if ties == Ties.ANY
        else find_lexicographic_pairs(_edges(cells_df, pair_join), labels_df)
    )
    matched_df = stage(matched_df.select(*_PAIR_KEYS, "overlap"))
    unmatched_df = union_all(
        join_on(
            labels_df.filter(f"is_{endpoint}"),
            matched_df.selectExpr("scope", f"label_{endpoint} AS y"),
            ["y", "scope"],
            "left_anti",
        ).selectExpr(
            "scope",
            f"{endpoint == 'from'} AS is_a",
            "struct(y IS NULL AS is_null, y) AS id",
        )
        for endpoint in ("from", "to")
    )
    fallback_pairs_df = pair_by_rank(unmatched_df, ["scope"]).filter("id_a IS NOT NULL")
    pairs_df = matched_df.withColumn("paired", F.lit(True)).unionByName(
        fallback_pairs_df.selectExpr(
            "scope",
            "id_a.y AS label_from",
            "id_b.y AS label_to",
            "id_b IS NOT NULL AS paired",
            "0L AS overlap",
        )
    )
    return join_on(pairs_df, sides_df, ["scope"]).select(*_MAPPING_COLUMNS)


def _edges(cells_df: DataFrame, join_fn: Join = join_on) -> DataFrame:
    id_exprs = "struct(label_from) AS id_a", "struct(label_to) AS id_b"
    return _count_overlaps(cells_df, join_fn).selectExpr(
        "*", *id_exprs, "overlap AS gain"
    )


def _find_any_optimal_pairs(cells_df: DataFrame) -> DataFrame:
    frequent_values_df = stage(
        cells_df.groupBy("x", "scope")
        .agg(
            F.expr("double(count_if(is_from)) AS sources"),
            F.expr("count_if(is_to) AS targets"),
        )
        .filter(
            f"sources * targets > {_FREQUENT_VALUE_PAIRS_PER_LABEL} * (sources + targets)"
        )
    )
    if row_count(frequent_values_df):
        rare_cells_df, frequent_cells_df = (
            join_on(cells_df, frequent_values_df, ["x", "scope"], how)
            for how in ("anti", "semi")
        )
        return _match_by_signature(
            _count_overlaps(rare_cells_df), stage(frequent_cells_df)
        )
    return find_optimal_pairs(_edges(cells_df))


def _match_by_signature(
    rare_overlaps_df: DataFrame, frequent_cells_df: DataFrame
) -> DataFrame:
    """Match labels without enumerating pairs that share only frequent values, such as a placeholder.

    Labels with the same set of frequent values share a signature (`kind`). A source label can be
    routed to a signature node, and is then paired with any target that receives flow from that node.
    """
    sources_df, targets_df, signature_overlaps_df = _compute_label_signatures(
        frequent_cells_df
    )
    direct_df = join_on(rare_overlaps_df, sources_df, ["label_from", "scope"], "left")
    direct_df = join_on(direct_df, targets_df, ["label_to", "scope"], "left")
    direct_df = join_on(
        direct_df, signature_overlaps_df, ["kind_from", "kind_to", "scope"], "left"
    )
    to_signature_df = pair_join(
        sources_df, signature_overlaps_df, ["kind_from", "scope"]
    )

    source = node_key("'from'", "label_from"), F.expr("1L")
    target = node_key("'to'", "label_to"), F.expr("-1L")
    signature = node_key("kind_to"), F.expr("0L")
    arc_dfs = [
        edges_df.withColumns(
            {"src": src[0], "src_supply": src[1], "dst": dst[0], "dst_supply": dst[1]}
        )
        for edges_df, src, dst in (
            (direct_df, source, target),
            (to_signature_df, source, signature),
            (targets_df, signature, target),
        )
    ]
    network_df = (
        union_all(arc_dfs, pad=True)
        .withColumn("overlap", F.expr("coalesce(overlap, 0) + coalesce(common, 0)"))
        .selectExpr("*", f"src_supply * ({UNIT} - overlap) AS cost", "1L AS capacity")
    )
    flows_df = stage(
        min_cost_flow(network_df)
        .filter("flow > 0")
        .selectExpr("*", "src_supply * dst_supply = 0 AS by_kind")
    )
    signature_flows_df = flows_df.filter("by_kind").selectExpr(
        "scope",
        "kind_to",
        "dst_supply = 0 AS is_a",
        "struct(label_from, label_to, overlap) AS id",
    )
    ranked_pairs_df = pair_by_rank(
        signature_flows_df, ["kind_to", "scope"], at_most=row_count(flows_df)
    )
    signature_pairs_df = ranked_pairs_df.select(
        "scope", "id_a.label_from", "id_b.label_to", "id_a.overlap"
    )
    return (
        flows_df.filter("NOT by_kind")
        .select(*_PAIR_KEYS, "overlap")
        .unionByName(signature_pairs_df)
    )


def _compute_label_signatures(
    frequent_cells_df: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the source and target label signatures, and the shared value count for each signature pair."""
    signature_dfs, value_dfs = [], []
    for endpoint in ("from", "to"):
        side_cells_df = frequent_cells_df.filter(f"is_{endpoint}")
        signatures_df = stage(
            side_cells_df.groupBy("scope", "y").agg(set_key("x").alias("kind"))
        )
        signature_dfs.append(
            signatures_df.toDF("scope", f"label_{endpoint}", f"kind_{endpoint}")
        )
        signature_cells_df = join_on(
            side_cells_df, signatures_df, ["y", "scope"]
        ).withColumn("y", F.col("kind"))
        value_dfs.append(signature_cells_df.drop("kind", "is_from", "is_to").distinct())
    return *signature_dfs, stage(
        count_shared_values(*value_dfs, pair_join).toDF(
            "scope", "kind_from", "kind_to", "common"
        )
    )
