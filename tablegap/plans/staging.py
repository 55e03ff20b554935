"""Lineage truncation by staging DataFrames as Parquet in the shared checkpoint directory.

A staged table survives executor loss. Unlike `DataFrame.checkpoint`, it is also compressed,
supports column pruning, and gives the planner accurate size statistics.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce, wraps
from pathlib import Path
from urllib.parse import urlparse
from weakref import WeakKeyDictionary

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tablegap.plans.folders import ScratchFolder

_MAX_FOOTER_FILES = 64

_staged_row_counts: WeakKeyDictionary[DataFrame, int | None] = WeakKeyDictionary()
_temporary_folders: ContextVar[list[ScratchFolder]] = ContextVar("temporary_folders")


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete everything staged inside the block on exit. Write or collect results before leaving it."""
    folders: list[ScratchFolder] = []
    token = _temporary_folders.set(folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in folders:
            folder.remove()


def tidy(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete its staged tables on exit, except those that its result reads from."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_folders = _temporary_folders.get([])
        with temporary_stages():
            result = job(*args, **kwargs)
            job_folders = _temporary_folders.get()
            input_path_parts = (
                {part for file in result.inputFiles() for part in file.split("/")}
                if job_folders
                else set()
            )
            for folder in [
                folder for folder in job_folders if folder.name in input_path_parts
            ]:
                job_folders.remove(folder)
                outer_folders.append(folder)
        return result

    return wrapper


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new path for intermediate files, with the same lifetime as tables staged in the current context."""
    folder = ScratchFolder(spark, prefix)
    _temporary_folders.get([]).append(folder)
    return folder.path


class LoopState:
    """The checkpointed state of an iterative job. Saving a new state deletes the previous one."""

    def __init__(self) -> None:
        self._folder: ScratchFolder | None = None
        self._remove_later = _temporary_folders.get([])

    def save(self, frame: DataFrame) -> DataFrame:
        previous_folder, self._folder = self._folder, ScratchFolder(
            frame.sparkSession, "stage"
        )
        self._remove_later.append(self._folder)
        frame.write.parquet(self._folder.path)
        if previous_folder:
            previous_folder.remove()
        staged = frame.sparkSession.read.schema(frame.schema).parquet(self._folder.path)
        _staged_row_counts[staged] = _count_rows_from_footers(self._folder.path)
        return staged


def stage(frame: DataFrame) -> DataFrame:
    """Materialize `frame` as Parquet and return the staged copy. This is a no-op if it is already staged."""
    return frame if is_staged(frame) else LoopState().save(frame)


def is_staged(frame: DataFrame) -> bool:
    return frame in _staged_row_counts


def row_count(frame: DataFrame) -> int:
    """Return the number of rows. The count is cached for staged tables."""
    if not is_staged(frame):
        return frame.count()
    if _staged_row_counts[frame] is None:
        _staged_row_counts[frame] = frame.count()
    return _staged_row_counts[frame]


def _count_rows_from_footers(path: str) -> int | None:
    """Count rows from Parquet footers, which is faster than running a Spark job.

    Returns None unless `path` is on a mounted file system and holds between 1 and `_MAX_FOOTER_FILES` files.
    """
    uri = urlparse(path)
    files = list(Path(uri.path).glob("*.parquet")) if uri.scheme in ("", "file") else []
    return (
        sum(pq.read_metadata(file).num_rows for file in files)
        if 0 < len(files) <= _MAX_FOOTER_FILES
        else None
    )


def collect_scalar(frame: DataFrame, agg_expr: str):
    """Evaluate a SQL aggregate over all rows and return its value."""
    return frame.selectExpr(agg_expr).first()[0]


def union_all(frames: Iterable[DataFrame], pad: bool = False) -> DataFrame:
    """Union `frames` by column name. With `pad`, missing columns are filled with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=pad), frames
    )
