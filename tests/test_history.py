"""Test that distance history is exact when one connected component of shared values contains most rows."""

import random
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from tablegap.operators.changes import _with_change_days, compute_distance_history
from tablegap.operators.value_matching import _split_by_merge_axis
from tablegap.plans.staging import stage
from tests import brute_force
from tests.helpers import (
    normalize_rows,
    random_category,
    create_df,
    parametrize_plans,
    settings,
)


@parametrize_plans("usual")
def test_large_component_is_split_across_partitions(spark):
    rows = [(0, 0, i, date(2024, 1, 1 + i % 3)) for i in range(600)]
    with settings(spark, {"spark.tablegap.pieceRows": 20}):
        partitioned_df = _with_change_days(
            stage(create_df(spark, rows, "component int, x int, y int, day date"))
        )
    assert partitioned_df.filter("size(days) = 4").count() == 600
    assert (
        max(
            count
            for _, count in partitioned_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 200
    )


@parametrize_plans("usual")
def test_history_matches_brute_force_with_skewed_component_sizes(spark):
    rng = random.Random(41)

    def random_values():
        return rng.choice(
            [
                (rng.randrange(60), random_category(rng, 2)),
                (rng.randrange(100, 160), rng.randrange(100, 160)),
            ]
        )

    a = [random_values() for _ in range(90)]
    b = {row_id: random_values() for row_id in range(80)}
    expected = []
    changes = [
        (
            n,
            rng.randrange(100),
            datetime(2024, 1, 1 + n // 30, 12, tzinfo=UTC),
            n % 4 == 0,
            *random_values(),
        )
        for n in range(90)
    ]
    input_dfs = (
        create_df(spark, a, "v int, w int"),
        create_df(
            spark,
            [(row_id, *values) for row_id, values in b.items()],
            "row_id long, v int, w int",
        ),
        create_df(
            spark,
            changes,
            "change_id long, row_id long, changed_at timestamp, is_delete boolean, v int, w int",
        ),
    )
    for n, row_id, changed_at, is_delete, *values in changes:
        b[row_id] = None if is_delete else tuple(values)
        if n % 30 == 29:
            costs = brute_force.value_costs(
                a, [values for values in b.values() if values]
            )
            expected.append(
                (changed_at.date(), *costs.shape, float(brute_force.best_score(costs)))
            )
    with settings(
        spark, {"spark.tablegap.pieceRows": 30, "spark.tablegap.lookupRows": 3}
    ):
        assert normalize_rows(
            compute_distance_history(*input_dfs, "v", "w")
        ) == normalize_rows(expected)


@parametrize_plans("usual")
def test_small_scopes_skip_merge_axis_selection_when_there_are_many_scopes(spark):
    cells = [(0, x, 0, 1) for x in range(50)] + [
        (scope, x, 0, 1) for scope in range(1, 9) for x in range(10)
    ]
    with settings(
        spark, {"spark.tablegap.pieceRows": 1000, "spark.tablegap.lookupRows": 3}
    ):
        dfs_by_axis = dict(
            _split_by_merge_axis(
                create_df(spark, cells, "scope int, x int, y int, surplus long")
            )
        )
    assert {axis: normalize_rows(df) for axis, df in dfs_by_axis.items()} == {
        "x": normalize_rows(cells[:50]),
        None: normalize_rows(cells[50:]),
    }
