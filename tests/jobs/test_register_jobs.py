from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tablegap.jobs import corrections, register_values, streams
from tablegap.operators.labels import label_mapping
from tablegap.sources.tables import load_register
from tests import brute_force
from tests.brute_force import best_score, numeric_costs, value_costs
from tests.helpers import normalize_rows
from tests.jobs.tables import parametrize_jobs, only, select_columns


def group_by_first_column(sides):
    groups = defaultdict(lambda: ([], []))
    for side, rows in enumerate(sides):
        for key, *values in rows:
            groups[key][side].append(values)
    return groups


@parametrize_jobs(register_values.matched_column_differences)
def test_column_differences_sum_to_optimal_score(result, tables):
    equal_counts = dict(select_columns(result, "column_name", "equal"))
    assert (
        list(equal_counts) == list(register_values.WIDE_COLUMNS)
        and len({sum(row[1:]) for row in result}) == 1
    )
    gain = brute_force.best_gain(
        1 - value_costs(*tables.register("record_id", "full_name"))
    )
    assert equal_counts["record_id"] + equal_counts["full_name"] == 2 * gain


@parametrize_jobs(register_values.region_value_distance)
def test_distance_by_region(result, tables):
    regions = group_by_first_column(
        tables.register("region_name", "occupation", "birth_date")
    ).items()
    assert normalize_rows(result) == normalize_rows(
        (name, len(a), len(b), best_score(value_costs(a, b)))
        for name, (a, b) in regions
    )


@parametrize_jobs(register_values.column_damage_ranking)
def test_ranks_columns_by_distance(result, tables):
    columns = "full_name address birth_date occupation schooling weekly_hours income home_owner".split()
    scores = {
        column: best_score(value_costs(*tables.register("record_id", column)))
        for column in columns
    }
    assert normalize_rows(result) == normalize_rows(
        (column, score, 1 + sum(other > score for other in scores.values()))
        for column, score in scores.items()
    )


@parametrize_jobs(register_values.nested_value_distance)
def test_nested_value_distance(result, tables):
    a, b = tables.register("skills", "dwelling")
    n_exact_matches = (Counter(map(repr, a)) & Counter(map(repr, b))).total()
    assert normalize_rows(result) == normalize_rows(
        [(max(len(a), len(b)), n_exact_matches, best_score(value_costs(a, b)))]
    )


@parametrize_jobs(register_values.wide_row_distance)
def test_wide_row_distance(result, tables):
    mismatch_counts = brute_force.differing(
        *tables.register(*register_values.WIDE_COLUMNS)
    )
    assert normalize_rows(result) == normalize_rows(
        [
            (
                max(mismatch_counts.shape),
                best_score(np.where(mismatch_counts <= 2, mismatch_counts / 8, 1)),
            )
        ]
    )


@parametrize_jobs(register_values.mixed_role_distance)
def test_mixed_role_distance_matches_brute_force_within_tolerance(
    result, tables, spark, data_dir
):
    mapping = label_mapping(
        *load_register(spark, data_dir), "record_id", "household_id", ties="any"
    ).collect()
    households = tables.register("household_id")
    renamed_side = "ab".index(only(mapping, "renamed_side"))
    label_lookup = dict(select_columns(mapping, "label_from", "label_to"))
    households[renamed_side] = [
        (label_lookup[label],) for (label,) in households[renamed_side]
    ]
    income_diffs = brute_force.scaled_differences(
        *([income for (income,) in side] for side in tables.register("income"))
    )
    mismatch_counts = brute_force.differing(
        *tables.register("record_id", "occupation")
    ) + brute_force.differing(*households)
    [score], optimal_score = result, best_score(
        (mismatch_counts + np.nan_to_num(income_diffs, nan=1)) / 4
    )
    assert (
        score.distance - 0.01
        <= score.lower_bound
        <= optimal_score
        <= score.upper_bound
        <= score.distance + 0.01
    )


@parametrize_jobs(register_values.compare_household_groupings)
def test_household_mapping_maximizes_overlap(result, tables):
    source, target = sorted(
        tables.register("record_id", "household_id"), key=len, reverse=True
    )
    source_labels, target_labels, overlaps = brute_force.build_contingency_table(
        source, target
    )
    paired = [row for row in result if row.paired]
    assert (
        sorted((row.label_from for row in result), key=brute_force.null_last)
        == source_labels
    )
    assert len({row.label_to for row in paired}) == len(paired) == min(overlaps.shape)
    assert all(
        row.overlap
        == overlaps[
            source_labels.index(row.label_from), target_labels.index(row.label_to)
        ]
        for row in paired
    )
    label_lookup = dict(select_columns(result, "label_from", "label_to"))
    score = best_score(
        value_costs(
            [(record_id, label_lookup[label]) for record_id, label in source], target
        )
    )
    total_overlap = sum(row.overlap for row in result)
    assert total_overlap == brute_force.best_gain(overlaps)
    assert all(
        (row.total_overlap, row.dataset_distance)
        == (total_overlap, pytest.approx(score))
        for row in result
    )


def evaluate_corrected_register(tables, as_of_date=None):
    """Apply changes to the noisy register and return its row count and distance from the clean register."""
    rows_by_id = {row.row_id: row for row in tables["records_noisy"]}
    for change in sorted(
        tables["record_changes"],
        key=lambda change: (change.changed_at, change.change_id),
    ):
        if as_of_date is None or change.changed_at.date() <= as_of_date:
            rows_by_id[change.row_id] = None if change.is_delete else change
    sides = [
        select_columns(side, "full_name", "address")
        for side in (tables["records_clean"], filter(None, rows_by_id.values()))
    ]
    return len(sides[1]), best_score(value_costs(*sides))


@parametrize_jobs(corrections.merge_changes_and_rescore)
def test_merge_and_rescore(result, tables):
    a, b = tables.register("full_name", "address")
    assert normalize_rows(result) == normalize_rows(
        [
            ("before", len(b), best_score(value_costs(a, b))),
            ("after", *evaluate_corrected_register(tables)),
        ]
    )


@parametrize_jobs(corrections.daily_distance_history)
def test_daily_distance_history(result, tables):
    days = {change.changed_at.date() for change in tables["record_changes"]}
    assert normalize_rows(result) == normalize_rows(
        (day, *evaluate_corrected_register(tables, day)) for day in days
    )


@parametrize_jobs(streams.stream_daily_drift)
def test_daily_drift(result, tables):
    events_by_day = defaultdict(list)
    for event in tables["events"]:
        if event.ts is not None:
            events_by_day[event.ts.date()].append((event.user_id, event.event_type))
    pairs = {
        day: (events_by_day.get(day - timedelta(1), []), rows)
        for day, rows in events_by_day.items()
    }
    assert normalize_rows(result) == normalize_rows(
        (day, len(a), len(b), best_score(value_costs(a, b)))
        for day, (a, b) in pairs.items()
    )
