import os
import random
from itertools import accumulate
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tablegap import Roles, dataset_distance, distance_edges, match_rows
from tablegap.operators.selection import prepare_metric_rows
from tablegap.plans.folders import ScratchFolder
from tablegap.plans.joins import join_on, pair_join
from tablegap.plans.scans import (
    RunningAggregate,
    add_row_numbers,
    add_running_aggregates,
)
from tablegap.plans.staging import LoopState, row_count, stage, temporary_stages, tidy
from tablegap.plans.tasks import apply_per_group
from tests.helpers import normalize_rows, create_df, parametrize_plans, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def capture_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@parametrize_plans("usual", "split")
def test_running_aggregates_equal_sequential_scan_per_group(spark):
    rng = random.Random(0)
    groups = {
        key: [rng.randint(-5, 5) for _ in range(size)]
        for key, size in ((None, 90), (0, 1), (1, 40))
    }
    rows = [
        (key, position, value)
        for key, values in groups.items()
        for position, value in enumerate(values)
    ]
    result_df = add_running_aggregates(
        create_df(spark, rows[::-1], "k int, o int, v int"),
        ["k"],
        ["o"],
        total=RunningAggregate("sum", "v"),
        last_five=RunningAggregate("max", "if(v = 5, o, NULL)"),
        lowest_later=RunningAggregate("min", "v", backward=True, skip_own=True),
    )
    expected = []
    for key, values in groups.items():
        for i, total in enumerate(accumulate(values)):
            positions_of_five = [
                position for position in range(i + 1) if values[position] == 5
            ]
            expected.append(
                (
                    key,
                    i,
                    total,
                    max(positions_of_five, default=None),
                    min(values[i + 1 :], default=None),
                )
            )
    assert normalize_rows(result_df.drop("v")) == normalize_rows(expected)


def test_row_numbering_spreads_hot_key_across_partitions(spark):
    df = spark.range(3000).selectExpr("if(id < 2900, 0, id) AS k", "id")
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, {"spark.tablegap.sliceRows": 100, **shuffle_conf}):
        assert (
            max_partition_rows(add_row_numbers(df, ["k"], ["id"], "n").filter("n = id"))
            < 1000
        )


def test_pair_join_spreads_hot_key_across_partitions(spark):
    left, right = (
        spark.range(300).selectExpr("if(id < 200, NULL, id) AS k", f"id AS {name}")
        for name in "lr"
    )
    with settings(spark, {"spark.tablegap.sliceRows": 400}):
        pairs = pair_join(left, right, ["k"])
        assert pairs.count() == pairs.distinct().count() == 200 * 200 + 100
        assert max_partition_rows(pairs) < 200 * 200 / 3


def test_join_with_aggregate_on_hot_key_uses_aqe_skew_join(spark, capsys):
    df = spark.range(20_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, NULL, id) AS k", "xxhash64(id) AS v"
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, {**NO_BROADCAST_CONF, **skew_conf}):
        joined_df = join_on(df, df.groupBy("k").count(), ["k"])
        assert joined_df.toArrow().num_rows == 20_000
    assert "skew=true" in capture_query_plan(joined_df, capsys)


def test_stage_writes_to_shared_checkpoint_dir(spark):
    staged_df = stage(spark.range(5))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(urlparse(checkpoint_dir).path in path for path in staged_df.inputFiles())
    assert (row_count(staged_df), stage(staged_df)) == (5, staged_df)


@pytest.mark.parametrize("master", ["local[2]", "yarn"])
def test_checkpoint_dir_is_optional_only_in_local_mode(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        applicationId="app",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    if master == "yarn":
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            ScratchFolder(session, "stage")
    else:
        assert ScratchFolder(session, "stage").path.startswith(checkpoint_dirs[-1])


def test_row_count_handles_stage_with_many_files(spark):
    assert row_count(stage(spark.range(140, numPartitions=70))) == 140


def test_iteration_state_keeps_only_latest_checkpoint(spark):
    state = LoopState()
    first_df = state.save(spark.range(3))
    files = [urlparse(path).path for path in first_df.inputFiles()]
    second_df = state.save(first_df.selectExpr("id + 1 AS id"))
    assert normalize_rows(second_df) == [(1,), (2,), (3,)] and not any(
        map(os.path.exists, files)
    )


def test_temporary_stage_cleanup_preserves_outer_iteration_state(spark):
    state = LoopState()
    with temporary_stages():
        temp_df = stage(spark.range(3))
        files = [urlparse(path).path for path in temp_df.inputFiles()]
        saved_df = state.save(temp_df.filter("id > 0"))
    assert normalize_rows(saved_df) == [(1,), (2,)] and not any(
        map(os.path.exists, files)
    )


def test_tidy_deletes_unreferenced_stages_on_success_and_failure(spark):
    files = []

    @tidy
    def run_job(fails):
        first_df = stage(spark.range(3))
        second_df = stage(first_df.filter("id > 0"))
        files.extend(
            urlparse(staged_df.inputFiles()[0]).path
            for staged_df in (first_df, second_df)
        )
        return second_df.selectExpr("absent" if fails else "id + 1")

    with temporary_stages():
        with pytest.raises(AnalysisException):
            run_job(fails=True)
        assert normalize_rows(run_job(fails=False)) == [(2,), (3,)] and list(
            map(os.path.exists, files)
        ) == [False, False, False, True]
    assert not any(map(os.path.exists, files))


def test_apply_per_group_passes_whole_groups_in_bounded_batches(spark):
    def get_sizes(batch):
        codes = batch.codes("k")[0]
        return np.bincount(codes)[codes], np.full(len(batch), len(batch))

    df = spark.range(600).selectExpr("id % 20 AS k")
    with settings(
        spark,
        {
            "spark.tablegap.pieceRows": 50,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 10,
        },
    ):
        actual = apply_per_group(
            df, "k", [], get_sizes, "in_group long, in_pack long"
        ).collect()
    assert {row.in_group for row in actual} == {30} and max(
        row.in_pack for row in actual
    ) <= 60


@pytest.mark.parametrize("operator", [dataset_distance, match_rows, distance_edges])
@pytest.mark.parametrize(
    "roles",
    [Roles(values=[0, 1]), Roles(values=[0], differences=[1])],
    ids=["value", "numeric"],
)
def test_query_plans_avoid_cross_joins_and_row_wise_python_udfs(
    spark, capsys, operator, roles
):
    df = spark.range(20).selectExpr("id % 3 AS v", "id % 7 AS w", "id")
    plan = capture_query_plan(
        operator(df, df.filter("id > 4"), roles, id_col="id"), capsys
    )
    assert not any(
        node in plan
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


def test_only_compared_columns_are_read(spark, capsys):
    df = stage(spark.range(5).selectExpr("id AS v", "id AS w", "string(id) AS remarks"))
    assert "ReadSchema: struct<v:bigint,w:bigint>" in capture_query_plan(
        prepare_metric_rows(df, df, Roles([0, 1]))[1], capsys
    )
