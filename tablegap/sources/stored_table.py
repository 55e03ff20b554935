"""A keyed Parquet table with atomic commits, so that jobs can be interrupted safely."""

import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablegap.plans.folders import list_names, make_empty_file
from tablegap.plans.joins import join_on
from tablegap.plans.staging import stage

_MAX_DELTAS = 8


class _Commit(NamedTuple):
    version: int
    kind: str
    folder: str


class StoredTable:
    """A versioned table that supports upserts by key. Concurrent writers are not supported.

    Each write goes to a new directory and becomes visible only once its commit marker exists, so
    readers never see a partial write. Upserts store only the changed rows as deltas, which are
    periodically compacted into a full snapshot to keep reads cheap. Old files are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        self.spark, self.path = spark, path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.partition_by = list(partition_by)

    def is_new(self) -> bool:
        return not self._commits()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version of the table, or the latest version earlier than `before`."""
        commits = [
            commit
            for commit in self._commits()
            if before is None or commit.version < before
        ]
        if not commits:
            return self.spark.createDataFrame([], self.schema).limit(0)
        commit_dfs = (
            self.spark.read.schema(self.schema)
            .parquet(f"{self.path}/data/{commit.folder}")
            .select(*self.schema.names)
            for commit in self._since_last_full(commits)
        )
        return reduce(self._overlaid, commit_dfs)

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert `rows`, replacing all rows with the same keys. No-op if `version` or a later one is committed."""
        commits = self._commits()
        if version is not None and commits and version <= commits[-1].version:
            return
        if len(self._since_last_full(commits)) <= _MAX_DELTAS:
            self._write(rows, "delta", version)
        else:
            rows = stage(rows.select(*self.schema.names))
            self._write(self._overlaid(self.read(), rows), "full", version)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""
        self._write(rows, "full", None)

    def _overlaid(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        return join_on(
            base_df, delta_df.select(*self.keys).distinct(), self.keys, "left_anti"
        ).unionByName(delta_df)

    def _write(self, rows: DataFrame, kind: str, version: int | None) -> None:
        if version is None:
            version = max((commit.version + 1 for commit in self._commits()), default=0)
        folder = uuid.uuid4().hex
        # Sorted files let a reader that filters on the first key skip most row groups.
        rows = rows.select(*self.schema.names).sortWithinPartitions(*self.keys)
        rows.write.partitionBy(*self.partition_by).parquet(f"{self.path}/data/{folder}")
        make_empty_file(self.spark, f"{self.path}/commits/{version}.{kind}.{folder}")

    def _commits(self) -> list[_Commit]:
        markers = (
            name.split(".") for name in list_names(self.spark, f"{self.path}/commits")
        )
        return sorted(
            _Commit(int(version), kind, folder) for version, kind, folder in markers
        )

    @staticmethod
    def _since_last_full(commits: list[_Commit]) -> list[_Commit]:
        return commits[
            max(
                (i for i, commit in enumerate(commits) if commit.kind == "full"),
                default=0,
            ) :
        ]
