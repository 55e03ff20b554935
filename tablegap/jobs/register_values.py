"""Jobs that compare the clean and the noisy register on categorical columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegap.api import dataset_distance, distance_edges, match_rows
from tablegap.operators import pairing
from tablegap.operators.labels import align_cell_labels, find_best_mapping
from tablegap.operators.many_columns import mixed_distance, wide_edges
from tablegap.operators.prepare import pair_profile
from tablegap.operators.row_pairs import (
    attach_rows,
    count_column_differences,
    value_distance,
)
from tablegap.operators.scores import build_match_report, matching_score
from tablegap.operators.sides import union_sides, count_cells
from tablegap.operators.value_matching import value_scores
from tablegap.operators.value_pairs import pair_histogram
from tablegap.plans.staging import collect_scalar, stage, tidy
from tablegap.roles import Roles, Ties
from tablegap.sources.tables import load_register, load_table

NAME_AND_ADDRESS = Roles(values=["full_name", "address"])
JOB_AND_BIRTH = Roles(values=["occupation", "birth_date"])
PERSON_COLUMNS = (
    "full_name",
    "address",
    "birth_date",
    "occupation",
    "schooling",
    "weekly_hours",
    "income",
)
WIDE_COLUMNS = ("record_id", *PERSON_COLUMNS)
MIXED_ROLES = Roles(
    values=["record_id", "occupation"],
    matches=["household_id"],
    differences=["income"],
    label_ties=Ties.ANY,
)


@tidy
def value_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of clean and noisy rows that match on name or address."""
    return distance_edges(
        *load_register(spark, data_dir), NAME_AND_ADDRESS, id_col="row_id"
    )


@tidy
def value_pair_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count row pairs by distance on occupation and birth date, to size their edge table."""
    return pair_histogram(
        union_sides(*load_register(spark, data_dir), x="occupation", y="birth_date")
    )


@tidy
def exact_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rows one-to-one on occupation and weekly hours, including duplicates."""
    return pairing.exact_matches(
        *load_register(spark, data_dir), ["occupation", "weekly_hours"], "row_id"
    )


@tidy
def dataset_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of both registers that remain unmatched after exact one-to-one matching."""
    columns = ["record_id", "full_name", "address", "birth_date", "occupation"]
    return pairing.find_unmatched_rows(*load_register(spark, data_dir), columns)


@tidy
def complete_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rows on unique record ids, then extend the result to all remaining rows of both registers."""
    a, b = load_register(spark, data_dir)
    key_matches = attach_rows(
        pairing.match_unique_keys(a, b, "record_id", "row_id"), a, b, "row_id"
    )
    scored_matches = value_distance(key_matches, *NAME_AND_ADDRESS.values)
    completed = pairing.complete_matching(
        scored_matches, a.select("row_id"), b.select("row_id")
    )
    return completed.replace("matched", "keyed", ["kind"])


@tidy
def score_reviewed_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the manually confirmed pairs, after dropping those that are not one-to-one."""
    a, b = load_register(spark, data_dir)
    confirmed_pairs = load_table(spark, data_dir, "reviewed_pairs").filter(
        "same_person"
    )
    flagged = stage(
        pairing.mark_conflicts(attach_rows(confirmed_pairs, a, b, "row_id"))
    )
    num_conflicts = collect_scalar(flagged, "count_if(conflict)")
    valid_pairs = value_distance(
        attach_rows(flagged.filter("NOT conflict"), a, b, "row_id"),
        *NAME_AND_ADDRESS.values,
    )
    return matching_score(valid_pairs, pair_profile(a, b).first().size).selectExpr(
        "size",
        f"{num_conflicts}L AS conflicts",
        "matched AS matched_pairs",
        "distance",
        "matched_distance",
    )


def register_matches(
    spark: SparkSession, data_dir: str, roles: Roles, algorithm: str
) -> DataFrame:
    """Return each clean row with its noisy match and both scores, for the given roles and algorithm."""
    a, b = load_register(spark, data_dir)
    return build_match_report(
        a, b, match_rows(a, b, roles, algorithm=algorithm, id_col="row_id"), "row_id"
    )


@tidy
def value_matches_optimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rows on name and address, minimizing total distance."""
    return register_matches(spark, data_dir, NAME_AND_ADDRESS, "hungarian").drop(
        "matched_distance"
    )


@tidy
def value_matches_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rows greedily on two low-cardinality columns, occupation and birth date."""
    return register_matches(spark, data_dir, JOB_AND_BIRTH, "greedy").drop(
        "dataset_distance"
    )


@tidy
def matched_column_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count differences per column across the optimal matches on record id and name."""
    a, b = load_register(spark, data_dir)
    matches = match_rows(
        a, b, Roles(values=["record_id", "full_name"]), id_col="row_id"
    )
    return count_column_differences(attach_rows(matches, a, b, "row_id"), WIDE_COLUMNS)


@tidy
def region_value_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance per region, to show where the noisy register differs most."""
    scores = dataset_distance(
        *load_register(spark, data_dir), JOB_AND_BIRTH, by=["region_name"]
    )
    return scores.select("region_name", "rows_a", "rows_b", "distance")


@tidy
def column_damage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank columns by their clean-to-noisy distance, comparing each together with the record id."""
    columns = [*PERSON_COLUMNS, "home_owner"]
    # Cast to string so that one job can score all columns. Adding 0 normalizes -0.0 to 0.0.
    stack_args = ", ".join(
        f"'{name}', string({'income + 0' if name == 'income' else name})"
        for name in columns
    )
    a, b = (
        side.selectExpr(
            "record_id", f"stack({len(columns)}, {stack_args}) AS (column_name, value)"
        )
        for side in load_register(spark, data_dir)
    )
    return (
        dataset_distance(a, b, Roles(values=["record_id", "value"]), by=["column_name"])
        .select(
            F.lit(columns).alias("names"),
            F.expr("map_from_entries(collect_list((column_name, distance))) AS found"),
        )
        .selectExpr(
            "transform(names, n -> struct(n AS column_name, coalesce(found[n], 1) AS distance)) AS scores"
        )
        .selectExpr("scores", "inline(scores)")
        .selectExpr(
            "column_name",
            "distance",
            "size(filter(scores, s -> s.distance > distance)) + 1 AS damage_rank",
        )
    )


@tidy
def nested_value_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between the registers on an array column and a struct column."""
    score = dataset_distance(
        *load_register(spark, data_dir), Roles(values=["skills", "dwelling"])
    )
    return score.select("size", "exact_pairs", "distance")


@tidy
def compare_household_groupings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align and score the registers' household labels, whose cardinality grows with the data.

    The number of ties grows too, so any mapping with maximum overlap is accepted.
    """
    cells = count_cells(
        union_sides(*load_register(spark, data_dir), x="record_id", y="household_id")
    )
    mapping = find_best_mapping(cells, Ties.ANY)
    return mapping.select(
        "label_from",
        "paired",
        "label_to",
        "overlap",
        F.lit(collect_scalar(mapping, "sum(overlap)"))
        .cast("long")
        .alias("total_overlap"),
        F.lit(value_scores(align_cell_labels(cells, mapping)).first().distance).alias(
            "dataset_distance"
        ),
    )


@tidy
def wide_row_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row pairs that differ in at most two of eight columns."""
    return wide_edges(
        *load_register(spark, data_dir), WIDE_COLUMNS, "row_id", max_differing=2
    )


@tidy
def wide_row_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance on eight columns, treating rows that differ in more than two as unrelated."""
    score = mixed_distance(
        *load_register(spark, data_dir), Roles(values=WIDE_COLUMNS), max_differing=2
    )
    return score.select("size", "distance")


@tidy
def mixed_role_distance(
    spark: SparkSession,
    data_dir: str,
    roles: Roles = MIXED_ROLES,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compute the distance on any mix of value, label and numeric columns, with no threshold.

    The returned bounds are within `tolerance` of the distance; a tolerance of 0 gives the exact result.
    """
    return mixed_distance(*load_register(spark, data_dir), roles, tolerance=tolerance)
