import random

import numpy as np
import pytest

from tablegap import (
    Roles,
    dataset_distance,
    label_distance,
    label_mapping,
    label_overlap,
    relabel,
)
from tests import brute_force
from tests.helpers import (
    normalize_rows,
    create_case_tables,
    random_category,
    create_df,
    collect_by_key,
    parametrize_plans,
    random_cases,
    settings,
)

SCHEMA = "v int, w int"
CASES = random_cases(
    lambda rng, cardinality: (
        random_category(rng, 2 * cardinality),
        random_category(rng, min(cardinality, 6)),
    ),
    count=120,
)


@parametrize_plans("usual", "split")
def test_overlap_counts_distinct_shared_values(spark):
    expected = []
    for trial, case in enumerate(CASES):
        labels_a, labels_b, contingency = brute_force.build_contingency_table(*case)
        expected += [
            (trial, labels_a[i], labels_b[j], int(contingency[i, j]))
            for i, j in np.argwhere(contingency)
        ]
    assert normalize_rows(
        label_overlap(*create_case_tables(spark, CASES, SCHEMA), "v", "w", ["trial"])
    ) == normalize_rows(expected)


@parametrize_plans("usual", "split", "many_labels")
def test_mapping_selects_first_optimal_assignment(spark):
    expected = []
    for trial, case in enumerate(CASES):
        side, mapping = brute_force.best_label_mapping(*case)
        expected += [
            (trial, side, label, *assignment) for label, assignment in mapping.items()
        ]
    assert normalize_rows(
        label_mapping(*create_case_tables(spark, CASES, SCHEMA), "v", "w", ["trial"])
    ) == normalize_rows(expected)


@parametrize_plans("usual", "split", "many_labels")
def test_score_matches_brute_force_on_aligned_tables(spark):
    scores = collect_by_key(
        dataset_distance(
            *create_case_tables(spark, CASES, SCHEMA), Roles(["v"], ["w"]), by=["trial"]
        )
    )
    for trial, case in enumerate(CASES):
        costs = brute_force.value_costs(*brute_force.align_labels(*case))
        assert scores[trial][0].distance == pytest.approx(brute_force.best_score(costs))


@pytest.mark.parametrize(
    "placeholders", [[], [-1, -1, -2, -3]], ids=["sparse", "widespread_values"]
)
@parametrize_plans("usual")
def test_mapping_maximises_overlap_for_high_cardinality_labels(spark, placeholders):
    rng = random.Random(11)

    def random_rows(num_rows, num_labels):
        return [
            (
                rng.choice([*placeholders, rng.randrange(300)]),
                random_category(rng, num_labels),
            )
            for _ in range(num_rows)
        ]

    cases = [
        (random_rows(400, 70), random_rows(380, 90)),
        (random_rows(300, 50), random_rows(420, 80)),
        CASES[1],
    ]
    with settings(
        spark, {"spark.tablegap.taskRows": 2400, "spark.tablegap.pieceRows": 100}
    ):
        mappings = collect_by_key(
            label_mapping(
                *create_case_tables(spark, cases, SCHEMA),
                "v",
                "w",
                ["trial"],
                ties="any"
            )
        )
    for trial, (a, b) in enumerate(cases):
        sources, targets, contingency = brute_force.build_contingency_table(
            *((a, b) if len(a) >= len(b) else (b, a))
        )
        paired = [row for row in mappings[trial] if row.paired]
        assert (
            sorted(
                (row.label_from for row in mappings[trial]), key=brute_force.null_last
            )
            == sources
        )
        assert (
            len({row.label_to for row in paired})
            == len(paired)
            == min(contingency.shape)
        )
        assert all(
            row.overlap
            == contingency[sources.index(row.label_from), targets.index(row.label_to)]
            for row in paired
        )
        assert sum(row.overlap for row in mappings[trial]) == brute_force.best_gain(
            contingency
        )


@parametrize_plans("usual")
def test_sparse_and_dense_solvers_break_ties_identically(spark):
    rng = random.Random(12)

    def random_rows(num_values):
        num_labels = rng.randint(30, 70)
        return [
            (random_category(rng, num_values), random_category(rng, num_labels))
            for _ in range(rng.randint(60, 120))
        ]

    a, b = create_case_tables(
        spark,
        [
            (random_rows(num_values), random_rows(num_values))
            for num_values in (20, 60, 100, 200, 400) * 6
        ],
        SCHEMA,
    )
    dense_mapping = normalize_rows(label_mapping(a, b, "v", "w", ["trial"]))
    with settings(
        spark, {"spark.tablegap.taskRows": 800, "spark.tablegap.pieceRows": 100}
    ):
        assert normalize_rows(label_mapping(a, b, "v", "w", ["trial"])) == dense_mapping


@pytest.mark.parametrize("padding", [1400, 1420])
@parametrize_plans("usual")
def test_unrelated_labels_do_not_change_a_tied_score(spark, padding):
    shared_rows = [(label, label) for label in range(10, 10 + padding)]
    a, b = (
        create_df(spark, rows + shared_rows, SCHEMA)
        for rows in ([(0, 2), (1, 0), (2, 0)], [(0, 0), (1, 0), (1, 0)])
    )
    assert dataset_distance(a, b, Roles(["v"], ["w"])).first().distance * (
        padding + 3
    ) == pytest.approx(1)


@parametrize_plans("many_labels")
def test_raises_when_tied_pairs_exceed_limit(spark):
    df = create_df(spark, [(1, 0), (1, 1)], SCHEMA)
    with settings(spark, {"spark.tablegap.tiedPairs": 3}), pytest.raises(
        ValueError, match="any best pairing"
    ):
        label_mapping(df, df, "v", "w")


@parametrize_plans("many_labels")
def test_tied_pairs_limit_applies_per_independent_block(spark):
    def with_ties(rows):
        return rows + [(100 + label // 2, label) for label in range(10, 50)]

    cases = [tuple(map(with_ties, case)) for case in CASES]
    expected = []
    for trial, case in enumerate(CASES):
        side, mapping = brute_force.best_label_mapping(*case)
        mapping |= {label: (label, True, 1) for label in range(10, 50)}
        expected += [
            (trial, side, label, *assignment) for label, assignment in mapping.items()
        ]
    with settings(spark, {"spark.tablegap.tiedPairs": 49}):
        assert normalize_rows(
            label_mapping(
                *create_case_tables(spark, cases, SCHEMA), "v", "w", ["trial"]
            )
        ) == normalize_rows(expected)


@parametrize_plans("usual")
def test_unmatched_label_maps_to_null(spark):
    a = create_df(spark, [(1, 0), (2, 0), (3, 0), (4, 1), (5, 1), (6, 2)], SCHEMA)
    b = create_df(spark, [(1, 8), (2, 8), (3, 7), (4, 7), (5, 7), (None, 7)], SCHEMA)
    assert normalize_rows(relabel(a, "w", label_mapping(a, b, "v", "w"))) == [
        (1, 8),
        (2, 8),
        (3, 8),
        (4, 7),
        (5, 7),
        (6, None),
    ]
    assert label_distance(a, b, "v", "w").count() == 15
    assert (
        dataset_distance(a, b, {"values": [0], "matches": [1]}, [0, 1]).first().distance
        == 0.25
    )


@parametrize_plans("usual")
def test_relabelled_clusters_have_zero_distance_across_data_types(spark):
    a = create_df(spark, [(1, 0), (2, 1), (3, 2)], SCHEMA)
    b = create_df(
        spark, [(1, "red"), (2, "green"), (3, "blue")], "record bigint, colour string"
    )
    assert dataset_distance(a, b, Roles(values=[0], matches=[1])).first().distance == 0
