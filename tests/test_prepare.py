import pytest

from tablegap import (
    Roles,
    auction_prices,
    complete_matching,
    dataset_distance,
    exact_matches,
    index_rows,
    limit_rows,
    match_edges,
    matching_score,
    mixed_distance,
    numeric_score,
    pair_profile,
    row_pairs,
    select_columns,
    value_distance,
)
from tablegap.api import match_rows
from tablegap.operators.pairing import (
    mark_conflicts,
    match_unique_keys,
    find_unmatched_rows,
)
from tablegap.operators.row_pairs import count_column_differences
from tablegap.roles import Metric
from tests.helpers import normalize_rows, create_df, collect_by_key, parametrize_plans

EDGES_SCHEMA = "id_a long, id_b long, distance double"


def create_letters_df(spark):
    rows = [
        ("é", 2, 0),
        (None, 1, 1),
        ("z", None, 2),
        ("z", 1, 3),
        ("Z", 1, 4),
        ("z", 1, 5),
    ]
    return create_df(spark, rows, "v string, w int, id long")


@pytest.fixture(scope="module")
def table(spark):
    return create_letters_df(spark)


def test_columns_are_selected_in_order_and_suffixed(table):
    assert select_columns(table, [2, "v"], "_n1").columns == ["id_n1", "v_n1"]


def test_ordered_limit_is_deterministic(table):
    assert [
        row.id for row in limit_rows(table.repartition(3), 2, ["id"]).collect()
    ] == [0, 1]


@parametrize_plans("usual", "split")
def test_index_rows_assigns_unique_consecutive_ids_with_nulls_last(spark):
    indexed_df = index_rows(create_letters_df(spark).drop("id").repartition(3), "n")
    assert normalize_rows(indexed_df) == [
        (0, "Z", 1),
        (1, "z", 1),
        (2, "z", 1),
        (3, "z", None),
        (4, "é", 2),
        (5, None, 1),
    ]


def test_pair_profile_swaps_only_when_second_side_is_strictly_larger(table):
    assert normalize_rows(pair_profile(table, table)) == [(6, 6, 6, False)]
    assert normalize_rows(pair_profile(table.limit(0), table)) == [(0, 6, 6, True)]


@parametrize_plans("usual", "split")
def test_exact_matches_pair_duplicates_by_ascending_id(spark):
    a = create_letters_df(spark)
    b = create_df(
        spark,
        [("z", 1, 9), ("z", 1, 8), ("z", 1, 7), (None, 1, 6), ("e", 2, 5)],
        "v string, w int, id long",
    )
    assert normalize_rows(exact_matches(a, b, ["v", "w"], "id")) == [
        (1, 6, None, 1),
        (3, 7, "z", 1),
        (5, 8, "z", 1),
    ]


def test_value_distance_of_explicit_pairs(table):
    pairs = value_distance(
        row_pairs(table.filter("id = 1"), table.filter("id < 4")), "v", "w"
    )
    assert normalize_rows(pairs.select("id_n2", "distance")) == [
        (0, 1),
        (1, 0),
        (2, 1),
        (3, 0.5),
    ]


def test_column_differences_are_counted_by_category(table):
    pairs = row_pairs(table.filter("id IN (1, 2)"), table.filter("id < 4"))
    assert normalize_rows(count_column_differences(pairs, ["v", "w"])) == [
        ("v", 3, 1, 3, 1),
        ("w", 3, 1, 3, 1),
    ]


def test_complete_matching_covers_all_rows_and_preserves_score(spark):
    matches = create_df(spark, [(1, 1, 0.5)], EDGES_SCHEMA)
    completed_df = complete_matching(matches, spark.range(3), spark.range(2))
    assert normalize_rows(completed_df) == [
        (0, 0, 1, "leftover"),
        (1, 1, 0.5, "matched"),
        (2, None, 1, "surplus"),
    ]
    assert (
        normalize_rows(matching_score(completed_df, 3))
        == normalize_rows(matching_score(matches, 3))
        == normalize_rows([(3, 1, 0, 2.5 / 3, 0.5)])
    )


def test_pairs_sharing_an_id_are_marked_as_conflicts(spark):
    pairs = create_df(
        spark, [(1, 1), (1, 1), (2, 2), (2, 3), (4, 3), (3, 4)], "id_a long, id_b long"
    )
    assert normalize_rows(mark_conflicts(pairs).filter("NOT conflict")) == [
        (1, 1, False),
        (3, 4, False),
    ]


@pytest.mark.parametrize(
    ("roles", "metric"),
    [
        (Roles([0, 1], [2], [3]), (Metric.VALUE, 0, 1)),
        (Roles([0], [2], [3]), (Metric.LABEL, 0, 2)),
        (Roles([0], [1, 2], [3]), (Metric.NUMERIC, 0, 3)),
    ],
)
def test_selects_first_applicable_metric(roles, metric):
    assert roles.metric() == metric


@pytest.mark.parametrize(
    ("roles", "algorithm"),
    [
        (Roles([0, 1]), "hungarian"),
        (Roles([0], [1]), "greedy"),
        (Roles([0], [], [1]), "auction"),
        (Roles([0], [], [1]), "greedy"),
    ],
)
def test_empty_tables_have_distance_one(table, roles, algorithm):
    assert normalize_rows(
        dataset_distance(table.limit(0), table.limit(0), roles, algorithm=algorithm)
    ) == [(0, 0, 0, 0, 0, 1, 1)]


def test_invalid_arguments_raise_before_any_spark_job(spark, table):
    value_roles = Roles([0, 1])
    numeric_roles = Roles([1], [], [0])
    map_df = table.selectExpr("map(1, 2) AS v", "w", "id")
    invalid_calls = {
        "two tables": lambda: dataset_distance(table, None, value_roles),
        "3 and 2 columns": lambda: dataset_distance(
            table, table.drop("id"), value_roles
        ),
        "no column 3": lambda: dataset_distance(table, table, value_roles, cols=[0, 3]),
        "no column -1": lambda: dataset_distance(table, table, Roles([0, -1])),
        "no column 1": lambda: dataset_distance(table, table, value_roles, cols=[2]),
        "Give two values": lambda: dataset_distance(
            table, table, {"values": [0, 1, 2]}
        ),
        "Unknown matcher 'greedy '": lambda: dataset_distance(
            table, table, value_roles, algorithm="greedy "
        ),
        "Unknown matcher None": lambda: match_edges(table, None),
        "threshold": lambda: dataset_distance(table, table, value_roles, threshold=0),
        "string with int": lambda: dataset_distance(
            table, table.select("w", "v", "id"), value_roles
        ),
        "Cannot compare map": lambda: dataset_distance(map_df, map_df, value_roles),
        "needs numbers": lambda: dataset_distance(table, table, numeric_roles),
        "at least one column": lambda: select_columns(table, []),
        "between 0 and 1": lambda: numeric_score(table, table, "v", "w", tolerance=-1),
        "epsilon": lambda: auction_prices(table, epsilon=0),
        "value column": lambda: mixed_distance(table, table, Roles(matches=[0])),
    }
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "refused")
    for message, invalid_call in invalid_calls.items():
        with pytest.raises(ValueError, match=message):
            invalid_call()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not get_job_ids("refused")


@pytest.mark.parametrize("algorithm", ["hungarian", "greedy"])
@pytest.mark.parametrize("roles", [Roles([0, 1]), Roles([0], [1]), Roles([0], [], [1])])
@parametrize_plans("split")
def test_grouping_key_is_null_safe(spark, roles, algorithm):
    a, b = (
        spark.range(num_rows).selectExpr(
            "id % 4 AS v",
            f"id % {cardinality} AS w",
            "id",
            "explode(array(NULL, 0)) AS g",
        )
        for num_rows, cardinality in ((24, 5), (20, 7))
    )
    groups = collect_by_key(
        match_rows(a, b, roles, algorithm=algorithm, id_col="id", by=["g"]), "g"
    )
    gains = [sum(1 - row.distance for row in groups[key]) for key in (None, 0)]
    assert gains[0] == pytest.approx(gains[1]) and gains[0] > 10


@parametrize_plans("usual")
def test_matches_unique_keys_and_reports_count_mismatches(spark):
    a = create_df(
        spark,
        enumerate(["once", "twice", "twice", None, "alone", "even"]),
        "id long, k string",
    )
    b = create_df(
        spark,
        enumerate([None, "twice", "once", "even", "only b", "only b"]),
        "id long, k string",
    )
    assert normalize_rows(match_unique_keys(a, b, "k", "id")) == [(0, 2), (5, 3)]
    assert normalize_rows(find_unmatched_rows(a, b, ["k"])) == [
        ("alone", 1, 0),
        ("only b", 0, 2),
        ("twice", 2, 1),
    ]
