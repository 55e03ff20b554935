"""Helpers for building small test inputs and collecting results. All generated data is synthetic."""

import logging
import random
import threading
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from types import ModuleType
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablegap.plans.staging import LoopState, row_count

NAN, INF = float("nan"), float("inf")

Case = tuple[list[tuple], list[tuple]]

# Size thresholds low enough for a few dozen rows to exercise the code paths for very large inputs.
PLAN_CONFIGS = {
    "usual": {},
    "split": {"sliceRows": 16, "pieceRows": 12, "lookupRows": 3},
    "distributed": {"pieceRows": 12, "taskRows": 120},
    "many_labels": {"taskRows": 1},
}


def parametrize_plans(*plans: str) -> Callable:
    """Run a test once per plan, concurrently with other tests. The test may only use the `spark` fixture."""
    return lambda test: pytest.mark.side_by_side(
        pytest.mark.parametrize("plan", plans)(test)
    )


@contextmanager
def settings(spark: SparkSession, values: dict) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def logged(module: ModuleType) -> Iterator[list[dict]]:
    """Capture the per-step metrics that `module` logs in the current thread."""
    handler = logging.Handler()
    metrics = []
    thread_id = threading.get_ident()
    handler.emit = lambda record: (
        metrics.append(record.args) if record.thread == thread_id else None
    )
    logger = logging.getLogger(module.__name__)
    logger.setLevel(logging.INFO)
    logger.addHandler(handler)
    try:
        yield metrics
    finally:
        logger.removeHandler(handler)


@contextmanager
def staged_tables() -> Iterator[list[tuple[DataFrame, int]]]:
    """Capture each DataFrame staged by the current thread, with its row count. Not safe in concurrent tests."""
    original_save = LoopState.save
    staged = []
    thread_id = threading.get_ident()

    def save_spy(state: LoopState, df: DataFrame) -> DataFrame:
        saved_df = original_save(state, df)
        if threading.get_ident() == thread_id:
            staged.append((df, row_count(saved_df)))
        return saved_df

    with patch.object(LoopState, "save", save_spy):
        yield staged


def count_shuffles(df: DataFrame) -> int:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def random_cases(
    make_row: Callable[[random.Random, int], tuple], count: int = 60, most: int = 25
) -> list[Case]:
    """Generate random table pairs, some with an empty side. `make_row` receives the RNG and a value cardinality."""
    rng = random.Random(count * most)
    cases = []
    for _ in range(count):
        cardinality = rng.choice([1, 2, 3, 5, 12])
        sizes = (rng.choice([0, 1, 2, rng.randint(3, most), most]) for _ in "ab")
        cases.append(
            tuple([make_row(rng, cardinality) for _ in range(size)] for size in sizes)
        )
    return [case for case in cases if any(case)]


def random_category(rng: random.Random, cardinality: int) -> int | None:
    return rng.choice([None, *range(cardinality)])


def measure(rng: random.Random, cardinality: int) -> float | None:
    edge_case = rng.choice([None, NAN, INF, -INF, 0.0, -0.0])
    return rng.choice(
        [
            edge_case,
            *[rng.randrange(cardinality + 1) * 25.0] * 3,
            *[round(rng.uniform(-20, 300), 2)] * 5,
        ]
    )


def create_case_tables(
    spark: SparkSession, cases: Sequence[Case], ddl: str
) -> tuple[DataFrame, DataFrame]:
    """Create one DataFrame per side from all cases, adding `trial` (case index) and `id` (row index) columns."""
    return tuple(
        create_df(
            spark,
            [
                (*row, trial, index)
                for trial, case in enumerate(cases)
                for index, row in enumerate(case[side])
            ],
            f"{ddl}, trial int, id long",
        )
        for side in (0, 1)
    )


def collect_by_key(df: DataFrame, key: str = "trial") -> dict[object, list[Row]]:
    groups = defaultdict(list)
    for row in df.collect():
        groups[row[key]].append(row)
    return groups


def normalize_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return rows in a deterministic order, with floats rounded and NaN made comparable."""

    def normalize_value(value):
        if isinstance(value, float):
            return "NaN" if value != value else round(value, 9) + 0.0
        return value

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted((tuple(map(normalize_value, row)) for row in rows), key=repr)
