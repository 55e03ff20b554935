"""Tests for jobs that persist tables: interruptions, restarts, replayed batches and late-arriving rows."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tablegap.jobs import clusterings, streams
from tablegap.matchers.greedy import greedy_matching
from tablegap.operators.changes import CorrectedTable
from tablegap.sources import stored_table
from tablegap.sources.stored_table import StoredTable
from tablegap.streaming import matching
from tablegap.streaming.bounds import BoundsTracker
from tablegap.streaming.drift import DailyDriftTracker
from tablegap.streaming.matching import GreedyTracker
from tablegap.streaming.overlaps import OverlapTracker
from tablegap.streaming.runner import catch_up
from tests import brute_force
from tests.helpers import normalize_rows, create_df, settings
from tests.jobs.tables import Tables


class SimulatedInterruption(Exception):
    pass


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a function that makes the n-th subsequent commit fail after its data is written."""

    def inject_failure(n: int) -> None:
        original_commit = stored_table.make_empty_file
        countdown = iter(range(n, 0, -1))

        def commit_or_fail(spark, path):
            if next(countdown, None) == 1:
                raise SimulatedInterruption
            original_commit(spark, path)

        monkeypatch.setattr(stored_table, "make_empty_file", commit_or_fail)

    return inject_failure


def test_stored_table_applies_upserts_and_ignores_replays(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "k int, v int", ["k"])
    expected = {}
    assert normalize_rows(table.read()) == []
    for version in range(11):
        expected[key := version % 4 or None] = version
        table.upsert(create_df(spark, [(key, version)], "k int, v int"), version)
    table.upsert(create_df(spark, [(9, 9)], "k int, v int"), 10)
    assert normalize_rows(table.read()) == normalize_rows(expected.items())
    assert normalize_rows(table.read(before=2)) == [(1, 1), (None, 0)]
    table.replace(create_df(spark, [], "k int, v int"))
    assert normalize_rows(table.read()) == []


def test_merge_is_atomic_and_ignores_stale_changes(spark, tmp_path, stop_at_commit):
    def create_changes(*rows):
        timestamped_rows = [
            (*row, datetime(2024, 1, day, tzinfo=UTC)) for *row, day in rows
        ]
        return create_df(
            spark,
            timestamped_rows,
            "change_id long, row_id long, is_delete boolean, v string, changed_at timestamp",
        )

    original_df = create_df(
        spark,
        [(1, "old", "kept"), (2, "old", "kept")],
        "row_id long, v string, other string",
    )
    changes_df = create_changes(
        (5, 1, False, "tied", 3),
        (6, 1, False, None, 3),
        (7, 2, True, None, 3),
        (8, 3, False, "new", 3),
    )
    table = CorrectedTable(original_df, str(tmp_path))
    stop_at_commit(1)
    with pytest.raises(SimulatedInterruption):
        table.merge(changes_df)
    table = CorrectedTable(original_df, str(tmp_path))
    assert normalize_rows(table.read().drop("changed_at")) == normalize_rows(
        original_df
    )
    assert table.merge(changes_df) == 3
    assert (
        table.merge(
            changes_df.union(
                create_changes((9, 1, False, "late", 2), (10, 2, False, "revived", 2))
            )
        )
        == 0
    )
    assert normalize_rows(table.read().drop("changed_at")) == [
        (1, None, "kept"),
        (3, "new", None),
    ]


def test_stream_interrupted_between_commits_does_not_double_count(
    spark, tmp_path, stop_at_commit
):
    schema = "run_id long, record_id long, cluster_label int"
    landing_path = str(tmp_path / "landing")
    tracker = OverlapTracker(
        create_df(spark, [(2, 1)], "run_id long, base_run_id long"), str(tmp_path)
    )

    def run_stream():
        catch_up(
            spark.readStream.schema(schema).parquet(landing_path),
            tracker,
            str(tmp_path / "checkpoint"),
        )

    create_df(
        spark,
        [(2, 7, None), (2, 8, None), (1, 7, 0), (1, None, 0), (2, None, 0)],
        schema,
    ).write.parquet(landing_path)
    stop_at_commit(2)
    with pytest.raises(StreamingQueryException):
        run_stream()
    create_df(spark, [(1, 7, 0), (1, 8, 0), (1, 8, 1)], schema).write.mode(
        "append"
    ).parquet(landing_path)
    run_stream()
    assert normalize_rows(tracker.overlaps.read()) == [(2, 0, None, 2), (2, 1, None, 1)]


def test_interrupted_backfill_resumes_without_duplicates(
    spark, data_dir, tmp_path, stop_at_commit
):
    stop_at_commit(4)
    with pytest.raises(StreamingQueryException):
        streams.stream_daily_drift(spark, data_dir, str(tmp_path))
    resumed, rerun = (
        normalize_rows(streams.stream_daily_drift(spark, data_dir, str(tmp_path)))
        for _ in range(2)
    )
    daily_counts = Counter(
        event.ts.date() for event in Tables(data_dir)["events"] if event.ts
    )
    assert resumed == rerun and [row[:3] for row in resumed] == normalize_rows(
        (d, daily_counts[d - timedelta(1)], daily_counts[d]) for d in daily_counts
    )


def test_bounds_ignore_replayed_batch_and_include_empty_runs(spark, tmp_path):
    tracker = BoundsTracker(
        create_df(spark, [(2, 1), (4, 3)], "run_id long, base_run_id long"),
        str(tmp_path),
    )
    rows = [
        (1, 7, "x"),
        (2, 7, "x"),
        (1, None, "x"),
        (2, None, "y"),
        (1, 8, None),
        (2, 9, None),
        (1, 5, "z"),
    ]
    for _ in range(2):
        tracker(
            create_df(
                spark, rows, "run_id long, record_id long, predicted_class string"
            ),
            0,
        )
    bounds = tracker.bounds.read().select(
        "run_id", "size", "exact_pairs", "lower_bound", "upper_bound"
    )
    assert normalize_rows(bounds) == [(2, 4, 1, 0.5, 0.625), (4, 0, 0, 1, 1)]


def test_late_event_updates_same_and_next_day_regardless_of_time_zone(spark, tmp_path):
    def create_events(*rows):
        timestamped_rows = [
            (day and datetime(2024, 1, day, 23, tzinfo=UTC), *row) for day, *row in rows
        ]
        return create_df(spark, timestamped_rows, "ts timestamp, u int, t int")

    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        tracker = DailyDriftTracker(create_events(), "ts", "u", "t", str(tmp_path))
        tracker(create_events((2, 1, 1), (2, 2, 2), (None, 1, 1), (5, 1, 1)), 0)
        tracker(create_events((1, 1, 1)), 1)
    assert normalize_rows(tracker.scores.read()) == [
        (date(2024, 1, 1), 0, 1, 1),
        (date(2024, 1, 2), 1, 2, 0.5),
        (date(2024, 1, 5), 0, 1, 1),
    ]


@pytest.mark.parametrize("trail", [2, 12])
def test_lower_cost_edge_triggers_cascading_rematch(spark, tmp_path, trail):
    chain = [
        ((step + 1) // 2, step // 2, (step + 1) / 100) for step in range(2 * trail + 1)
    ]
    isolated_edges = [(n, n, 0.5) for n in range(20, 60)]
    batches = [
        chain[1:] + isolated_edges + [(*chain[0][:2], 0.99)],
        [chain[0], (20, 20, 0.9)],
    ]
    tracker = GreedyTracker(spark, str(tmp_path))
    for batch_id, batch in enumerate(batches):
        tracker(
            create_df(spark, batch, "id_a long, id_b long, distance double"), batch_id
        )
    pairs = tracker.matching.read().dropna().collect()
    brute_force.check_greedy(
        pairs, brute_force.build_cost_matrix(batches[0] + batches[1])
    )


def test_long_cascade_rematches_only_affected_component(spark, tmp_path, monkeypatch):
    def build_chain(start_id):
        return [
            (start_id + (step + 1) // 2, start_id + step // 2, (step + 1) / 100)
            for step in range(9)
        ]

    def greedy_matching_spy(edges):
        rematched_ids.update(row.id_a for row in edges.collect())
        return greedy_matching(edges)

    rematched_ids = set()
    ingested_edges = []
    tracker = GreedyTracker(spark, str(tmp_path))
    monkeypatch.setattr(matching, "greedy_matching", greedy_matching_spy)
    monkeypatch.setattr(matching, "_LOCAL_STEPS", 1)
    isolated_edges = [(n, n, 0.5) for n in range(20, 80)]
    # The last batch connects two components that are separate in the stored index and invalidates matches in both.
    batches = [
        build_chain(0)[1:] + build_chain(10)[1:] + isolated_edges,
        build_chain(0)[:1],
        [build_chain(10)[0], (14, 20, 0.085)],
    ]
    for batch_id, (batch, affected_ids) in enumerate(
        zip(batches, [range(80), range(5), range(10, 21)])
    ):
        rematched_ids.clear()
        tracker(
            create_df(spark, batch, "id_a long, id_b long, distance double"), batch_id
        )
        ingested_edges += batch
        brute_force.check_greedy(
            tracker.matching.read().dropna().collect(),
            brute_force.build_cost_matrix(ingested_edges),
        )
        assert len(rematched_ids) > 3 and rematched_ids <= set(affected_ids)


def test_restarted_sweep_scores_only_missing_runs(spark, data_dir, tmp_path):
    run_ids = [
        run.run_id
        for run, *_ in Tables(data_dir).comparisons("clustering", "cluster_outputs")
    ]
    schema = "run_id bigint, noise_kind string, noise_level double, distance double"
    existing_rows = [
        (run_id, "stored before the stop", 0.0, 0.0) for run_id in run_ids[1:]
    ]
    StoredTable(spark, str(tmp_path), schema, ["run_id"]).upsert(
        create_df(spark, existing_rows, schema)
    )
    results = [
        normalize_rows(
            clusterings.noise_sweep_clustering(spark, data_dir, str(tmp_path))
        )
        for _ in range(2)
    ]
    assert (
        results[0] == results[1]
        and len(results[0]) == len(run_ids)
        and set(existing_rows) < set(results[0])
    )


def test_repeated_relabelling_overwrites_run_rows(spark, data_dir, tmp_path):
    first, second = (
        normalize_rows(clusterings.relabel_clusterings(spark, data_dir, str(tmp_path)))
        for _ in range(2)
    )
    assert first == second and list(tmp_path.glob(f"data/*/run_id={first[0][0]}"))
