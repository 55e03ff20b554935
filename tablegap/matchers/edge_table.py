"""Utilities to clean and filter edge tables and split them into connected components."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.functions.keys import node_key
from tablegap.graph.components import node_components
from tablegap.graph.links import explode_endpoints
from tablegap.matchers.bounds import Neighbourhoods
from tablegap.operators.sides import build_scope_column
from tablegap.plans.groups import has_group_over
from tablegap.plans.joins import join_on
from tablegap.plans.limits import PIECE_ROWS
from tablegap.plans.staging import collect_scalar, stage

EDGE_COLUMNS = ("id_a", "id_b", "distance")


def clean_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate edges, keeping each pair's minimum distance in [0, 1). A missing pair implies distance 1."""
    valid_edges = edges.filter(
        "distance >= 0 AND distance < 1 AND id_a IS NOT NULL AND id_b IS NOT NULL"
    )
    return valid_edges.groupBy(*by, "id_a", "id_b").agg(
        F.expr("min(double(distance)) AS distance")
    )


def scoped_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return clean_edges(edges, by).select(build_scope_column(by), *EDGE_COLUMNS)


def to_graph_links(edges: DataFrame) -> DataFrame:
    """Add `src` and `dst` node keys to scoped edges. Equal ids on different sides map to different nodes."""
    return edges.withColumns(
        {"src": node_key("'a'", "id_a"), "dst": node_key("'b'", "id_b")}
    )


def build_solver_links(edges: DataFrame) -> DataFrame:
    """Apply `to_graph_links`, adding each link's `known_component` if any scope is large.

    Compact labels are first propagated between adjacent edges, so the connected components step
    processes only a few links instead of every link with its long node keys.
    """
    edges = stage(edges)
    if not has_group_over(edges, ["scope"], PIECE_ROWS.of(edges)):
        return to_graph_links(edges)
    # Label collisions are harmless: the affected components are just solved together.
    neighbourhoods = Neighbourhoods(edges)
    labelled = edges
    label_expr = "shiftrightunsigned(xxhash64(id_a, scope), 24)"
    for side in "baba":
        compared = neighbourhoods.best_of_others(labelled, side, met=label_expr)
        labelled = compared.selectExpr(
            *edges.columns,
            f"{label_expr} AS earlier",
            f"greatest({label_expr}, met) AS mark",
        )
        label_expr = "mark"
    labelled = stage(labelled)
    node_expr = "unhex(hex(mark))"
    label_links = labelled.selectExpr(
        "true AS scope", "unhex(hex(earlier)) AS src", f"{node_expr} AS dst"
    )
    components = stage(node_components(label_links.filter("src != dst").distinct()))
    with_component = join_on(
        labelled.selectExpr(*edges.columns, f"{node_expr} AS node"),
        components,
        ["node"],
        "left",
    )
    return to_graph_links(
        stage(
            with_component.selectExpr(
                *edges.columns, "coalesce(component, node) AS known_component"
            )
        )
    )


def problem_size(edges: DataFrame) -> int:
    """Return the larger of the two sides' distinct id counts."""
    return collect_scalar(edges, "greatest(count(DISTINCT id_a), count(DISTINCT id_b))")


def residual_edges(
    edges: DataFrame, matches: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the edges with neither endpoint in `matches`."""
    for id_col in ("id_a", "id_b"):
        edges = join_on(
            edges, matches.select(id_col, *by).distinct(), [id_col, *by], "left_anti"
        )
    return edges


def edge_components(edges: DataFrame) -> DataFrame:
    """Return `side`, `row_id` and `component` for each id, labelling components by their smallest `id_a`."""
    links = stage(to_graph_links(scoped_edges(edges)))
    ids = explode_endpoints(
        links, side=("'a'", "'b'"), row_id=("id_a", "id_b")
    ).distinct()
    with_component = stage(ids.join(node_components(links), "node"))
    labels = (
        with_component.filter("side = 'a'")
        .groupBy("component")
        .agg(F.expr("min(row_id) AS name"))
    )
    return join_on(with_component, labels, ["component"]).selectExpr(
        "side", "row_id", "name AS component"
    )
