"""Two tables in; their edges, matches or score out."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.matchers.auction import auction_matching
from tablegap.matchers.edge_table import clean_edges
from tablegap.matchers.greedy import greedy_matching
from tablegap.matchers.optimal import optimal_matching
from tablegap.operators.labels import align_row_labels, label_scores
from tablegap.operators.numeric_auction import run_numeric_auction
from tablegap.operators.numeric_greedy import numeric_greedy_matches
from tablegap.operators.numeric_matching import (
    numeric_bounds,
    numeric_matches,
    numeric_scores,
)
from tablegap.operators.numeric_pairs import numeric_edges
from tablegap.operators.numeric_threshold import match_within_threshold
from tablegap.operators.scores import AuctionResult, matching_score, score_matches
from tablegap.operators.selection import prepare_metric_rows, with_ids
from tablegap.operators.sides import count_cells, unpack_scope
from tablegap.operators.value_auction import run_value_auction
from tablegap.operators.value_matching import value_matches, value_scores
from tablegap.operators.value_pairs import value_edges
from tablegap.plans.joins import join_on
from tablegap.plans.staging import row_count, collect_scalar, stage
from tablegap.roles import Algorithm, ColumnRef, Metric, Roles


def dataset_distance(
    a: DataFrame,
    b: DataFrame,
    roles: Roles | Mapping,
    cols: Sequence[ColumnRef] | None = None,
    algorithm: str | Algorithm = "hungarian",
    threshold: float = 1.0,
    id_col: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Score how far apart two tables are, from 0 (the same rows) to 1 (nothing alike).

    Args:
        a, b: Equally wide tables. Repeated rows count.
        roles: Which of the selected columns to compare, and how. This chooses the metric.
        cols: The columns to select on both sides, by position or name. By default, all.
        algorithm: `hungarian`, `greedy` or `auction`, in any case.
        threshold: Pairs this far apart, or farther, count as unrelated.
        id_col: A column that is unique within each table. By default rows are numbered.
        by: Columns that split the tables into separate comparisons.

    Returns:
        One row, or one per `by` group: `rows_a`, `rows_b`, `size`, `matched`, `exact_pairs`,
        `distance` and `matched_distance` (see `operators.scores`).

    Raises:
        ValueError: If the arguments do not fit the tables. No job has run by then.
    """
    algorithm = Algorithm.named(algorithm)
    _validate_threshold(threshold)
    metric, rows = prepare_metric_rows(a, b, roles, cols, id_col, by)
    if (
        metric is not Metric.NUMERIC
        and threshold > 0.5
        and algorithm is not Algorithm.AUCTION
    ):
        scores = (
            partial(label_scores, ties=Roles.of(roles).label_ties)
            if metric is Metric.LABEL
            else value_scores
        )
        return scores(count_cells(rows), by, greedy=algorithm is Algorithm.GREEDY)
    if metric is Metric.NUMERIC and threshold == 1 and algorithm is Algorithm.HUNGARIAN:
        return numeric_scores(rows, by)
    rows = stage(with_ids(rows))
    return score_matches(
        rows, _compute_matches(rows, Roles.of(roles), algorithm, threshold), by
    )


def match_rows(
    a: DataFrame,
    b: DataFrame,
    roles: Roles | Mapping,
    cols: Sequence[ColumnRef] | None = None,
    algorithm: str | Algorithm = "hungarian",
    threshold: float = 1.0,
    id_col: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """The pairs behind `dataset_distance`, for the same arguments: `id_a`, `id_b`, `distance`.

    Without `id_col`, ids are those that `index_rows` gives, ordering by the compared columns.
    """
    algorithm = Algorithm.named(algorithm)
    _validate_threshold(threshold)
    _, rows = prepare_metric_rows(a, b, roles, cols, id_col, by)
    return unpack_scope(
        _compute_matches(stage(with_ids(rows)), Roles.of(roles), algorithm, threshold),
        by,
    )


def auction_rows(
    a: DataFrame,
    b: DataFrame,
    roles: Roles | Mapping,
    cols: Sequence[ColumnRef] | None = None,
    epsilon: float | None = None,
    id_col: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Let the rows of `a` bid for those of `b`, and return the prices that prove the matching nearly the best.

    One row per `id_b`: its owner `id_a`, their `distance` and its `price`; or null, 1 and 0 if nobody owns it. No row
    of `a` could raise its profit, 1 - distance - price or else 0, by more than `epsilon` by choosing otherwise. So the
    score is within `epsilon` of the best. The default is 1 / (n + 1) for n rows in the larger table. No edge table is
    built. For the other arguments, see `dataset_distance`.
    """
    if epsilon is not None and not 0 < epsilon <= 1:
        raise ValueError("epsilon must be above 0 and at most 1.")
    rows = stage(with_ids(prepare_metric_rows(a, b, roles, cols, id_col, by)[1]))
    lots = rows.filter("NOT is_a").selectExpr("scope", "id AS id_b")
    lot = ["id_b", "scope"]
    for outcome in _build_auction(rows, Roles.of(roles), epsilon):
        lots = join_on(lots, outcome, lot, "left")
    return unpack_scope(lots.fillna({"distance": 1.0, "price": 0.0}), by)


def distance_edges(
    a: DataFrame,
    b: DataFrame,
    roles: Roles | Mapping,
    cols: Sequence[ColumnRef] | None = None,
    threshold: float = 1.0,
    id_col: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """All pairs strictly closer than `threshold`: `id_a`, `id_b`, `distance`.

    A value that p and q rows share makes p times q edges. To match or score, use `match_rows` or
    `dataset_distance`, which need no such table.
    """
    _validate_threshold(threshold)
    metric, rows = prepare_metric_rows(a, b, roles, cols, id_col, by)
    rows = stage(with_ids(rows))
    if metric is Metric.NUMERIC:
        return unpack_scope(numeric_edges(rows, threshold), by)
    return unpack_scope(
        value_edges(_align_if_label_metric(rows, Roles.of(roles)), threshold), by
    )


def label_distance(
    a: DataFrame,
    b: DataFrame,
    value: str,
    label: str,
    id_col: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """The edges of the label metric: the value metric on a value and its aligned label."""
    return distance_edges(
        a, b, Roles(values=[value], matches=[label]), id_col=id_col, by=by
    )


def numeric_score(
    a: DataFrame,
    b: DataFrame,
    key: str,
    measure: str,
    tolerance: float = 0.0,
    by: Sequence[str] = (),
    replicas: bool = False,
) -> DataFrame:
    """The optimal score under the numeric metric, without the pairs.

    Returns `rows_a`, `rows_b`, `size`, `match_cost`, `distance`, and a `lower_bound` and
    `upper_bound` at most `tolerance` apart. A tolerance makes very large tables far cheaper.

    With a tolerance and very many keys, `replicas` is cheaper still: keys are solved in independent
    shares, and where the figures fall within the tolerance then depends on the size settings.
    """
    if not 0 <= tolerance <= 1:
        raise ValueError("tolerance must lie between 0 and 1.")
    _, rows = prepare_metric_rows(
        a, b, Roles(values=[key], differences=[measure]), by=by
    )
    return numeric_bounds(rows, tolerance, by, replicas)


def match_edges(
    edges: DataFrame,
    algorithm: str | Algorithm = "hungarian",
    by: Sequence[str] = (),
    size: int | None = None,
) -> DataFrame:
    """Match any table of `id_a`, `id_b` and `distance` with the matcher of that name.

    The auction comes within 1 / (`size` + 1) of the best score. By default, `size` counts only ids that have edges.
    """
    algorithm = Algorithm.named(algorithm)
    if size is not None and size < 0:
        raise ValueError("size must not be negative.")
    if algorithm is Algorithm.AUCTION:
        return auction_matching(edges, None if size is None else 1 / (size + 1), by)
    return (greedy_matching if algorithm is Algorithm.GREEDY else optimal_matching)(
        edges, by
    )


def mark_matches(
    edges: DataFrame, size: int, algorithm: str | Algorithm = "hungarian"
) -> DataFrame:
    """Every usable edge with `is_match`, the larger table's row count `size`, and the `dataset_distance` reached."""
    matches = stage(match_edges(edges, algorithm, size=size))
    marked = clean_edges(edges).join(
        matches.selectExpr("id_a", "id_b", "true AS is_match"), ["id_a", "id_b"], "left"
    )
    score = matching_score(matches, size).first().distance
    totals = {"size": F.lit(size).cast("long"), "dataset_distance": F.lit(score)}
    return marked.fillna(False, ["is_match"]).withColumns(totals)


def _validate_threshold(threshold: float) -> None:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")


def _align_if_label_metric(rows: DataFrame, roles: Roles) -> DataFrame:
    return (
        align_row_labels(rows, ties=roles.label_ties)
        if roles.metric()[0] is Metric.LABEL
        else rows
    )


def _default_epsilon(rows: DataFrame) -> float:
    return 1 / (
        collect_scalar(rows.groupBy("scope", "is_a").count(), "coalesce(max(count), 0)")
        + 1
    )


def _build_auction(
    rows: DataFrame, roles: Roles, epsilon: float | None = None, priced: bool = True
) -> AuctionResult:
    if roles.metric()[0] is Metric.NUMERIC:
        return run_numeric_auction(rows, epsilon or _default_epsilon(rows), priced)
    return run_value_auction(_align_if_label_metric(rows, roles), row_count(rows))


def _compute_matches(
    rows: DataFrame, roles: Roles, algorithm: Algorithm, threshold: float
) -> DataFrame:
    is_numeric = roles.metric()[0] is Metric.NUMERIC
    if algorithm is Algorithm.AUCTION and (
        threshold == 1 if is_numeric else threshold > 0.5
    ):
        return _build_auction(rows, roles, priced=False).matches
    # Greedy matching under a threshold is the same, stopped early; so is any matching of equal rows.
    greedy = algorithm is Algorithm.GREEDY
    close = F.col("distance") < threshold
    if not is_numeric:
        return value_matches(
            _align_if_label_metric(rows, roles),
            row_count(rows),
            greedy or threshold <= 0.5,
        ).filter(close)
    if greedy:
        return numeric_greedy_matches(rows).filter(close)
    if threshold < 1:
        return match_within_threshold(
            rows,
            threshold,
            _default_epsilon(rows) if algorithm is Algorithm.AUCTION else None,
        )
    return numeric_matches(rows)
