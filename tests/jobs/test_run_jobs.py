import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tablegap.jobs import clusterings, runs
from tests import brute_force
from tests.helpers import normalize_rows
from tests.jobs.tables import (
    to_positional_pairs,
    parametrize_jobs,
    only,
    select_columns,
)

LABEL_COLUMNS = ("record_id", "cluster_label")


@pytest.fixture(scope="module")
def comparisons(tables):
    """Return the run, both sides' rows, and both sides' (record_id, label) pairs for each noisy clustering."""
    run_outputs = tables.comparisons("clustering", "cluster_outputs")
    return [
        (
            run,
            (a, b),
            (select_columns(a, *LABEL_COLUMNS), select_columns(b, *LABEL_COLUMNS)),
        )
        for run, a, b in run_outputs
    ]


def label_costs(labelled):
    return brute_force.value_costs(*brute_force.align_labels(*labelled))


def filter_by_run(result, run):
    return [row for row in result if row.run_id == run.run_id]


def labels_by_record(rows):
    labels = defaultdict(set)
    for record_id, label in rows:
        labels[record_id].add(label)
    labels.pop(None, None)
    return labels


@parametrize_jobs(clusterings.label_mapping)
def test_label_mapping(result, comparisons):
    expected = []
    for run, _, labelled in comparisons:
        side, mapping = brute_force.best_label_mapping(*labelled)
        expected += [
            (run.run_id, side, label, *assignment)
            for label, assignment in mapping.items()
        ]
    assert normalize_rows(result) == normalize_rows(expected)


@parametrize_jobs(clusterings.relabel_clusterings)
def test_relabelled_rows(result, comparisons):
    expected = []
    for run, sides, labelled in comparisons:
        side, mapping = brute_force.best_label_mapping(*labelled)
        rows = select_columns(sides["ab".index(side)], "row_id", *LABEL_COLUMNS)
        expected += [(run.run_id, *row, mapping[row[-1]][0]) for row in rows]
    assert normalize_rows(result) == normalize_rows(expected)


@parametrize_jobs(clusterings.clustering_matches_optimal)
def test_optimal_matches(result, comparisons):
    for run, sides, labelled in comparisons:
        run_rows = filter_by_run(result, run)
        score = brute_force.check_optimal(
            to_positional_pairs(run_rows, *sides), label_costs(labelled)
        )
        assert all(row.dataset_distance == pytest.approx(score) for row in run_rows)


@parametrize_jobs(clusterings.clustering_matches_greedy)
def test_greedy_matches(result, comparisons):
    for run, sides, labelled in comparisons:
        pairs = to_positional_pairs(filter_by_run(result, run), *sides)
        brute_force.check_greedy(pairs, label_costs(labelled))
        mean_distance = np.mean([pair[2] for pair in pairs] or [1])
        assert all(
            row.matched_distance == pytest.approx(mean_distance)
            for row in filter_by_run(result, run)
        )


@parametrize_jobs(clusterings.label_edge_counts)
def test_edge_counts(result, comparisons):
    assert normalize_rows(result) == normalize_rows(
        (run.run_id, row.row_id, int((costs == 0).sum()), int((costs == 0.5).sum()))
        for run, sides, labelled in comparisons
        for row, costs in zip(sides[0], label_costs(labelled))
    )


@parametrize_jobs(clusterings.noise_sweep_clustering)
def test_clustering_sweep(result, comparisons):
    assert normalize_rows(result) == normalize_rows(
        (
            run.run_id,
            run.noise_kind,
            run.noise_level,
            brute_force.best_score(label_costs(labelled)),
        )
        for run, _, labelled in comparisons
    )


@parametrize_jobs(clusterings.clustering_distance_matrix)
def test_distance_matrix(result, tables):
    rows_by_run = {run.run_id: [] for run in tables["runs"] if run.task == "clustering"}
    for row in tables["cluster_outputs"]:
        rows_by_run.get(row.run_id, []).append((row.record_id, row.cluster_label))
    assert normalize_rows(result) == normalize_rows(
        (
            run_a,
            run_b,
            brute_force.best_score(
                label_costs((rows_by_run[run_a], rows_by_run[run_b]))
            ),
        )
        for run_a, run_b in combinations(sorted(rows_by_run), 2)
    )


@parametrize_jobs(clusterings.record_label_stability)
def test_label_stability(result, comparisons):
    outcome_counts = defaultdict(lambda: [0, 0, 0])
    for _, _, labelled in comparisons:
        labels_a, labels_b = map(labels_by_record, brute_force.align_labels(*labelled))
        for record_id, labels in labels_a.items():
            outcome_counts[record_id][
                0 if labels & labels_b[record_id] else 1 if labels_b[record_id] else 2
            ] += 1
    assert normalize_rows(result) == normalize_rows(
        (record_id, *counts) for record_id, counts in outcome_counts.items()
    )


@parametrize_jobs(clusterings.cluster_drift_report)
def test_drift_report(result, comparisons):
    outcome_counts = defaultdict(lambda: [0, 0, 0])
    for run, _, (a, b) in comparisons:
        side, mapping = brute_force.best_label_mapping(a, b)
        pairs = {
            (label, target)[:: 1 if side == "a" else -1]
            for label, (target, paired, _) in mapping.items()
            if paired
        }
        labels_b = labels_by_record(b)
        for record_id, label in set(a):
            is_stable = any(
                (label, label_b) in pairs for label_b in labels_b[record_id]
            )
            outcome_counts[run.run_id, label][
                0 if is_stable else 1 if labels_b[record_id] else 2
            ] += (record_id is not None)
    assert normalize_rows(result) == normalize_rows(
        (*key, *counts) for key, counts in outcome_counts.items()
    )


@parametrize_jobs(clusterings.approx_label_overlap)
def test_approximate_label_overlap(result, comparisons):
    estimates = {row[:3]: row.overlap_estimate for row in result}
    assert len(estimates) == len(result)
    for run, _, labelled in comparisons:
        labels_a, labels_b, overlaps = brute_force.build_contingency_table(*labelled)
        sizes_a, sizes_b = (
            Counter(label for record_id, label in set(side) if record_id is not None)
            for side in labelled
        )
        for (i, j), overlap in np.ndenumerate(overlaps):
            error = abs(estimates.pop((run.run_id, labels_a[i], labels_b[j])) - overlap)
            assert error <= 1 + 0.03 * (sizes_a[labels_a[i]] + sizes_b[labels_b[j]])
    assert not estimates


@pytest.fixture(scope="module")
def classifications(tables):
    run_outputs = tables.comparisons("classification", "class_outputs")
    return [
        (run, *(select_columns(side, "record_id", "predicted_class") for side in sides))
        for run, *sides in run_outputs
    ]


@parametrize_jobs(runs.noise_sweep_classification)
def test_classification_sweep(result, classifications):
    expected = []
    for run, a, b in classifications:
        score = brute_force.best_score(brute_force.value_costs(a, b))
        expected.append(
            (
                run.run_id,
                run.noise_kind,
                run.noise_level,
                (Counter(a) & Counter(b)).total(),
                score,
            )
        )
    assert normalize_rows(result) == normalize_rows(expected)


@parametrize_jobs(runs.sampled_run_distance)
def test_sampled_distance(result, classifications):
    assert len(result) == len(classifications)
    for run, a, b in classifications:
        [row] = filter_by_run(result, run)
        tolerance = 0.01 + 7 / math.sqrt(row.size) if a and b else 0
        assert row.size == max(len(a), len(b))
        assert (
            abs(
                row.distance_estimate
                - brute_force.best_score(brute_force.value_costs(a, b))
            )
            <= tolerance
        )


@parametrize_jobs(runs.noise_sweep_regression)
def test_regression_sweep(result, tables):
    for run, *sides in tables.comparisons("regression", "regression_outputs"):
        optimal_score = brute_force.best_score(
            brute_force.numeric_costs(
                *(select_columns(s, "record_id", "prediction") for s in sides)
            )
        )
        assert (
            optimal_score - 1e-9
            <= only(filter_by_run(result, run), "distance")
            <= min(optimal_score + 0.01, 1)
        )
        assert only(filter_by_run(result, run), "size") == max(map(len, sides))
