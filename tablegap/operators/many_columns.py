"""Compare rows on any number of columns. The cost of a pair is the mean of its per-column distances."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.functions.distances import finite
from tablegap.functions.keys import node_key
from tablegap.graph.junctions import flow_around_junctions
from tablegap.graph.market import MEMBER_CAPACITY, UNIT
from tablegap.operators.labels import align_row_labels
from tablegap.operators.numeric_scale import difference_scale
from tablegap.operators.pools import (
    ARC_COLUMNS,
    ColumnLayout,
    find_pairs_by_blocking,
    find_pairs_by_pooling,
    build_pool_network,
)
from tablegap.operators.prepare import validate_table_pair, select_columns
from tablegap.operators.selection import validate_sides
from tablegap.operators.sides import make_column_aliases, union_sides, count_cells
from tablegap.operators.sure_pairs import extract_forced_pairs
from tablegap.plans.joins import join_on, pair_join
from tablegap.plans.staging import row_count, stage, union_all
from tablegap.roles import Roles

_MIN_TOLERANCE = 1e-12


def wide_edges(
    a: DataFrame, b: DataFrame, columns: Sequence[str], id_col: str, max_differing: int
) -> DataFrame:
    """Return row pairs differing in at most `max_differing` of `columns`, with their normalized Hamming distance."""
    validate_table_pair(a, b)
    aliases = make_column_aliases(columns)
    rows_df = union_sides(a, b, id=id_col, **aliases)
    columns = list(aliases)
    nodes_df = _build_supply_nodes(count_cells(rows_df, columns), columns)
    pairs_df, large_blocks_df = find_pairs_by_blocking(nodes_df, columns, max_differing)
    if row_count(large_blocks_df):
        pairs_df = pairs_df.unionByName(
            find_pairs_by_pooling(large_blocks_df, columns, max_differing)
        )
    edges_df = pairs_df.selectExpr(
        "src", "dst", f"differing / {len(columns)} AS distance"
    ).distinct()
    row_ids_df = stage(
        join_on(rows_df, nodes_df.drop("scope"), [*columns, "is_a"]).select(
            "node", "id"
        )
    )
    with_id_a_df = stage(edges_df.join(row_ids_df.toDF("src", "id_a"), "src"))
    return pair_join(with_id_a_df, row_ids_df.toDF("dst", "id_b"), ["dst"]).select(
        "id_a", "id_b", "distance"
    )


def mixed_distance(
    a: DataFrame,
    b: DataFrame,
    roles: Roles | Mapping,
    max_differing: int | None = None,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return one row with the row counts, `size`, optimal score `distance`, `lower_bound` and `upper_bound`.

    A value or label column costs 1 on a mismatch; labels are first aligned on the first value
    column. A numeric column costs its scaled difference, or 1 if either number is missing. Pairs
    with more than `max_differing` columns at full cost are treated as unrelated. Numbers are
    quantized to a grid that keeps the bounds within `tolerance` of `distance`; without numeric
    columns the score is exact. A tolerance of 0 selects the finest grid, leaving only rounding error.
    """
    rows_df, layout = _normalize_rows(a, b, Roles.of(roles), tolerance)
    columns = layout.columns
    # Exact matches and forced pairs can be fixed early only without a cut-off, which breaks the triangle inequality.
    exact_matches_sql = "least(rows_a, rows_b)" if max_differing is None else "0L"
    cells_df = count_cells(rows_df, columns).selectExpr(
        "*", f"{exact_matches_sql} AS pairs"
    )
    unmatched_df = cells_df.withColumns(
        {name: F.expr(f"{name} - pairs") for name in ("rows_a", "rows_b")}
    )
    nodes_df = _build_supply_nodes(unmatched_df, columns)
    forced_pair_dfs, nodes_df = (
        extract_forced_pairs(nodes_df, layout)
        if max_differing is None
        else ([], nodes_df)
    )
    flows_df = flow_around_junctions(
        _build_flow_network(nodes_df, layout, max_differing)
    )

    null_count_sql = " + ".join(
        ["0", *(f"int({numeric_col} IS NULL)" for numeric_col in layout.numbers)]
    )
    gain_dfs = [
        cells_df.selectExpr(
            "rows_a",
            "rows_b",
            f"pairs * (1 - ({null_count_sql}) / {len(columns)}) AS gain",
            "pairs",
        ),
        flows_df.selectExpr(
            "if(src_supply > 0, flow, 0) AS pairs",
            f"pairs - flow * (cost / {UNIT}) AS gain",
        ),
        *(
            df.selectExpr("pairs", f"pairs * (1 - cost / {UNIT}) AS gain")
            for df in forced_pair_dfs
        ),
    ]
    totals_df = union_all(gain_dfs, pad=True).selectExpr(
        *[f"coalesce(sum({name}), 0) AS {name}" for name in gain_dfs[0].columns]
    )
    error_bound_sql = f"pairs * {len(layout.numbers) / len(columns) / layout.steps}D / greatest(size, 1)"
    return totals_df.selectExpr(
        "rows_a",
        "rows_b",
        "greatest(rows_a, rows_b) AS size",
        "1 - gain / greatest(size, 1) AS distance",
        f"greatest(distance - {error_bound_sql}, 0) AS lower_bound",
        f"least(distance + {error_bound_sql}, 1) AS upper_bound",
    )


def _normalize_rows(
    a: DataFrame, b: DataFrame, roles: Roles, tolerance: float
) -> tuple[DataFrame, ColumnLayout]:
    """Return the union of both tables, with labels aligned and numbers quantized, and its column layout."""
    validate_table_pair(a, b)
    selected_cols = [*roles.values, *roles.matches, *roles.differences]
    if not selected_cols or (roles.matches and not roles.values):
        raise ValueError(
            "Name at least one column, and a value column to align any labels on."
        )
    if tolerance < 0:
        raise ValueError("tolerance must not be negative.")
    aliases = list(make_column_aliases(selected_cols))
    num_categorical = len(aliases) - len(roles.differences)
    grid_steps = (
        int(len(roles.differences) / len(aliases) / max(tolerance, _MIN_TOLERANCE)) + 1
    )
    # Refine the grid just enough for each step to have an integer cost.
    layout = ColumnLayout(
        aliases[:num_categorical],
        aliases[num_categorical:],
        UNIT // len(aliases) // (UNIT // len(aliases) // grid_steps),
    )
    label_cols = layout.categories[len(roles.values) :]
    a, b = validate_sides(
        *(select_columns(df, selected_cols).toDF(*aliases) for df in (a, b)),
        label_cols,
        layout.numbers,
    )

    rows_df = union_sides(a, b, **dict(zip(aliases, aliases)))
    for numeric_col in layout.numbers:
        stats = difference_scale(a, b, numeric_col).first()
        offset = F.expr(finite(numeric_col)) - (
            stats.scale and min(stats.min_a, stats.min_b)
        )
        # Always round half up, so that no difference between the tables exceeds the full cost of a column.
        rows_df = rows_df.withColumn(
            numeric_col, F.floor(offset / stats.scale * layout.steps + 0.5)
        )
    for label_col in label_cols:
        labelled_df = stage(
            rows_df.withColumn("x", F.col(aliases[0])).withColumnRenamed(label_col, "y")
        )
        rows_df = (
            align_row_labels(labelled_df, ties=roles.label_ties)
            .drop("x")
            .withColumnRenamed("y", label_col)
        )
    return rows_df, layout


def _build_supply_nodes(cells_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted_df = cells_df.selectExpr(
        "scope", *columns, "stack(2, true, rows_a, false, -rows_b) AS (is_a, supply)"
    )
    return stage(
        unpivoted_df.filter("supply != 0").withColumn(
            "node", node_key("is_a", *columns)
        )
    )


def _build_flow_network(
    nodes_df: DataFrame, layout: ColumnLayout, max_differing: int | None
) -> DataFrame:
    mismatch_limit = len(layout.columns) - 1
    arc_dfs = []
    if max_differing is not None and max_differing < mismatch_limit:
        mismatch_limit = max_differing
        if not layout.numbers:
            pairs_df, nodes_df = find_pairs_by_blocking(
                nodes_df, layout.columns, mismatch_limit
            )
            arc_dfs.append(pairs_df.drop("differing"))
    if row_count(nodes_df) or not arc_dfs:
        arc_dfs.append(build_pool_network(nodes_df, layout, mismatch_limit))
    min_cost_arcs_df = (
        union_all(arc_dfs).groupBy(*ARC_COLUMNS).agg(F.expr("min(cost) AS cost"))
    )
    return min_cost_arcs_df.withColumn("capacity", F.expr(MEMBER_CAPACITY))
