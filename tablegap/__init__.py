"""Compute the distance between two tables using one-to-one row matching on Spark."""

from tablegap.api import (
    auction_rows,
    dataset_distance,
    distance_edges,
    label_distance,
    mark_matches,
    match_edges,
    match_rows,
    numeric_score,
)
from tablegap.matchers.auction import (
    approximate_matching,
    auction_matching,
    auction_prices,
)
from tablegap.matchers.edge_table import clean_edges, edge_components, residual_edges
from tablegap.matchers.greedy import greedy_matching
from tablegap.matchers.optimal import (
    certain_matches,
    maximum_matching,
    optimal_matching,
)
from tablegap.operators.labels import label_mapping, label_overlap, relabel
from tablegap.operators.many_columns import mixed_distance, wide_edges
from tablegap.operators.nearest import find_nearest_rows
from tablegap.operators.numeric_scale import difference_scale
from tablegap.operators.pairing import complete_matching, exact_matches
from tablegap.operators.prepare import (
    index_rows,
    limit_rows,
    pair_profile,
    select_columns,
)
from tablegap.operators.row_pairs import numeric_distance, row_pairs, value_distance
from tablegap.operators.scores import matching_score
from tablegap.plans.staging import temporary_stages
from tablegap.roles import Algorithm, Roles, Ties
from tablegap.session import build_session

__all__ = [
    "Algorithm",
    "Roles",
    "Ties",
    "approximate_matching",
    "auction_matching",
    "auction_prices",
    "auction_rows",
    "build_session",
    "certain_matches",
    "clean_edges",
    "complete_matching",
    "dataset_distance",
    "difference_scale",
    "distance_edges",
    "edge_components",
    "exact_matches",
    "greedy_matching",
    "index_rows",
    "label_distance",
    "label_mapping",
    "label_overlap",
    "limit_rows",
    "mark_matches",
    "match_edges",
    "match_rows",
    "matching_score",
    "maximum_matching",
    "mixed_distance",
    "numeric_distance",
    "numeric_score",
    "optimal_matching",
    "pair_profile",
    "relabel",
    "residual_edges",
    "row_pairs",
    "select_columns",
    "temporary_stages",
    "value_distance",
    "wide_edges",
]
