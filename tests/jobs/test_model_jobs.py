import numpy as np
import pytest

from tablegap.jobs import model_outputs
from tablegap.jobs.register_values import PERSON_COLUMNS
from tests import brute_force
from tests.brute_force import best_score
from tests.helpers import create_df
from tests.jobs.tables import parametrize_jobs, only, select_columns

SIDES = ("clean", "noisy")


def numbers(rows, *columns):
    """Convert columns to a float matrix, with dates as ordinals and null or non-finite values as NaN."""
    values = [
        [value.toordinal() if hasattr(value, "year") else value for value in row]
        for row in select_columns(rows, *columns)
    ]
    matrix = np.array(values, float).reshape(len(rows), len(columns))
    return np.where(np.isfinite(matrix), matrix, np.nan)


def answers(result, tables, column):
    """Return a result column as one array per side, in input row order."""
    value_by_key = {(row.side, row.row_id): row[column] for row in result}
    assert len(value_by_key) == len(result) == sum(map(len, tables.register()))
    return [
        np.array([value_by_key[side, row.row_id] for row in rows])
        for side, rows in zip(SIDES, tables.register())
    ]


@parametrize_jobs(model_outputs.cluster_and_compare)
def test_clusters_are_compact_aligned_and_scored(result, tables):
    labelled = []
    for rows, labels in zip(
        tables.register(), answers(result, tables, "cluster_label")
    ):
        features = numbers(rows, "schooling", "weekly_hours", "income")
        scaled = np.nan_to_num(
            (features - np.nanmean(features, axis=0)) / np.nanstd(features, axis=0)
        )
        inertia = sum(
            scaled[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )
        assert set(labels) <= set(range(8)) and inertia <= 0.35 * (scaled**2).sum()
        labelled.append(
            [(row.record_id, int(label)) for row, label in zip(rows, labels)]
        )
    common_pairs = {
        pair for pair in set(labelled[0]) & set(labelled[1]) if pair[0] is not None
    }
    assert len(common_pairs) == brute_force.best_gain(
        brute_force.build_contingency_table(*labelled)[2]
    )
    assert only(result, "dataset_distance") == pytest.approx(
        best_score(brute_force.value_costs(*labelled))
    )


def find_best_split(features, labels):
    best_accuracy = 0.0
    for values in features.T:
        for fill_value in (-np.inf, np.inf):
            filled = np.where(np.isnan(values), fill_value, values)
            accuracies = (
                (filled[None, :] <= np.unique(filled)[:, None]) == labels
            ).mean(axis=1)
            best_accuracy = max(best_accuracy, accuracies.max(), 1 - accuracies.min())
    return best_accuracy


@parametrize_jobs(model_outputs.classify_and_compare)
def test_classifier_accuracy_meets_decision_stump_baseline(result, tables):
    predictions_by_model = [
        answers(result, tables, f"{name}_prediction") for name in SIDES
    ]
    for side, rows in enumerate(tables.register()):
        matrix = numbers(
            rows, "birth_date", "schooling", "weekly_hours", "income", "home_owner"
        )
        has_label = ~np.isnan(matrix[:, -1])
        accuracy = (
            predictions_by_model[side][side][has_label] == matrix[has_label, -1]
        ).mean()
        assert (
            accuracy
            >= find_best_split(matrix[has_label, :-1], matrix[has_label, -1]) - 0.02
        )
    assert only(result, "dataset_distance") == pytest.approx(
        (predictions_by_model[0][0] != predictions_by_model[1][0]).mean() / 2
    )


@parametrize_jobs(model_outputs.regress_and_compare)
def test_regressions_match_least_squares_fit(result, tables):
    predictions = []
    for fit, rows in zip(sorted(result), tables.register()):
        matrix = numbers(rows, "schooling", "weekly_hours", "income")
        valid_mask = ~np.isnan(matrix).any(axis=1)
        design_matrix = np.c_[np.ones(valid_mask.sum()), matrix[valid_mask, :2]]
        expected = (
            design_matrix @ np.linalg.lstsq(design_matrix, matrix[valid_mask, 2])[0]
        )
        assert fit.rows_used == valid_mask.sum() and design_matrix @ fit[
            2:5
        ] == pytest.approx(expected)
        predictions.append(
            list(
                zip(
                    (
                        row.record_id
                        for row, is_valid in zip(rows, valid_mask)
                        if is_valid
                    ),
                    expected.tolist(),
                )
            )
        )
    assert (
        abs(
            only(result, "dataset_distance")
            - best_score(brute_force.numeric_costs(*predictions))
        )
        <= 0.01
    )


def compute_auc(distances, labels):
    positives, negatives = (
        np.array([d for d, label in zip(distances, labels) if label is target])
        for target in (True, False)
    )
    return (np.sign(negatives[None, :] - positives[:, None]).mean() + 1) / 2


@parametrize_jobs(model_outputs.learned_pair_distance)
def test_learned_distance_auc_meets_hamming_baseline_on_held_out_pairs(result, tables):
    a, b = (
        {row[0]: row[1:] for row in side}
        for side in tables.register("row_id", *PERSON_COLUMNS)
    )
    held_out = {
        r.review_id: r
        for r in tables["reviewed_pairs"]
        if r.held_out and r.id_a in a and r.id_b in b
    }
    assert sorted(row.review_id for row in result) == sorted(held_out)
    assert all(0 <= row.distance <= 1 for row in result)
    labels = [held_out[row.review_id].same_person for row in result]
    hamming_distances = [
        brute_force.differing([a[row.id_a]], [b[row.id_b]]).item() for row in result
    ]
    assert (
        compute_auc([row.distance for row in result], labels)
        >= compute_auc(hamming_distances, labels) - 0.03
    )


@parametrize_jobs(model_outputs.learned_matching)
def test_learned_matches_are_optimal_and_agree_with_held_out_labels(
    result, tables, spark, data_dir
):
    candidates_df = create_df(
        spark,
        set(select_columns(tables["candidate_edges"], "id_a", "id_b")),
        "id_a long, id_b long",
    )
    edges = (
        model_outputs.learned_distances(spark, data_dir, candidates_df)
        .filter("distance < 0.5")
        .collect()
    )
    row_indices, col_indices = (
        np.unique([edge[side] for edge in edges], return_inverse=True)[1]
        for side in (0, 1)
    )
    costs = brute_force.build_cost_matrix(
        list(zip(row_indices, col_indices, [edge.distance for edge in edges]))
    )
    assert sum(1 - row.distance for row in result) == pytest.approx(
        brute_force.best_gain(1 - costs), rel=1e-5
    )
    matched_pairs = set(select_columns(result, "id_a", "id_b"))
    assert (
        len(result)
        == len({row.id_a for row in result})
        == len({row.id_b for row in result})
    )
    assert matched_pairs <= set(
        select_columns(tables["candidate_edges"], "id_a", "id_b")
    )
    labels = [
        r.same_person
        for r in tables["reviewed_pairs"]
        if r.held_out and (r.id_a, r.id_b) in matched_pairs
    ]
    assert labels.count(True) > 4 * labels.count(False)
