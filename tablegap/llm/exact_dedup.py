"""Streaming exact deduplication over an append-only Parquet table.

RocksDB keeps one entry per digest, with no expiry: the id of the first document with that digest, and its locator
(file path and row index). The state holds no text. When a digest is seen again, both texts are fetched by locator and
compared byte by byte, so even a hash collision cannot drop a document.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegap.llm.rows import stage_with_broadcast_hint
from tablegap.plans.folders import ScratchFolder, exists
from tablegap.plans.joins import join_on
from tablegap.plans.staging import new_scratch_path, stage
from tablegap.streaming.runner import catch_up

_WHITE_SPACE = " \t\n\v\f\r"
_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_CONF = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Otherwise each partition preallocates megabytes of disk, regardless of its state size.
    f"{_STATE_STORE}.rocksdb.allowFAllocate": "false",
    # The stream stops once it has caught up, so its state stores should not stay loaded in executor memory.
    f"{_STATE_STORE}.unloadOnCommit": "true",
}


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    previous_conf = {name: spark.conf.get(name, None) for name in _ROCKSDB_CONF}
    for name, value in _ROCKSDB_CONF.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@dataclass(frozen=True)
class ExactDeduplicator:
    """Finds the documents in `source` that are identical after removing all ASCII whitespace.

    `source` is a Parquet file or an append-only directory of immutable files. All state is stored in `folder`, so a
    new instance with the same two paths resumes where the last one stopped. The state key is the first `key_digits`
    hex digits of the SHA-256; fewer digits shrink the state without changing the results.

    A null text is treated as empty and matches any whitespace-only text. Identical rows are ordinary duplicates, null
    ids sort last, other columns are not read, and empty input gives an empty result. Texts are never truncated.
    """

    spark: SparkSession
    source: str
    folder: str
    id_col: str = "doc_id"
    text_col: str = "text"
    key_digits: int = 64

    def catch_up(self) -> None:
        """Ingest the files added since the last call."""
        parent, _, name = self.source.rstrip("/").rpartition("/")
        # A single file can only be streamed through a glob pattern.
        source_stream = self.spark.readStream.schema(self._stored().schema).parquet(
            f"{parent or '.'}/{{{name}}}"
        )
        entries = self._entries(source_stream)
        ledger_path = f"{self.folder}/ledger"
        entries.writeStream.trigger(availableNow=True).start(
            ledger_path, "parquet", checkpointLocation=f"{self.folder}/ledger-progress"
        ).awaitTermination()

        entries = self.spark.readStream.schema(entries.schema).parquet(ledger_path)
        first_occurrences = entries.groupBy("key").agg(
            F.expr("min(struct(seen_at, id, locator)) AS holder")
        )
        with _use_rocksdb_state_store(self.spark):
            combined_stream = entries.unionByName(
                first_occurrences, allowMissingColumns=True
            )
            catch_up(
                combined_stream,
                self._record_batch,
                f"{self.folder}/state",
                output_mode="update",
            )

    def sightings(self) -> DataFrame:
        """Return the log of ingested rows: `id`, `locator`, and `copy_of` (the id of an earlier duplicate, or null).

        Log entries are immutable. `colliding_text` is set only if the key was first seen with a different text.
        """
        entries = self._entries(self._stored()).limit(0)
        empty_log = self._sighting(
            entries.withColumn("holder", F.struct("id", "locator")),
            F.lit(None).cast("string"),
        )
        batch_glob = f"{self.folder}/sightings/*"
        return (
            self.spark.read.schema(empty_log.schema).parquet(batch_glob)
            if exists(self.spark, batch_glob)
            else empty_log
        )

    def decisions(self) -> DataFrame:
        """Return each ingested row's id, `keep_id`, `group_size`, `kept`, `text_sha256` and `locator`.

        Exactly one row per duplicate group is kept: the one with the most code points, then the smallest id.
        """
        ingested_rows = self.sightings()
        group_keys = ["text_sha256", "colliding_text"]
        best_row = F.expr(
            "min(struct(-n_chars AS brevity, isnull(id) AS nameless, id, locator)) AS best"
        )
        duplicate_groups = stage(
            ingested_rows.groupBy(*group_keys)
            .agg(best_row, F.count("*").alias("group_size"))
            .filter("group_size > 1")
        )
        return join_on(ingested_rows, duplicate_groups, group_keys, "left").select(
            F.col("id").alias(self.id_col),
            F.expr("IF(best IS NULL, id, best.id) AS keep_id"),
            F.expr("coalesce(group_size, 1) AS group_size"),
            F.expr("best IS NULL OR best.locator = locator AS kept"),
            "text_sha256",
            "locator",
        )

    def survivors(self) -> DataFrame:
        """Return the deduplicated source rows with all their columns."""
        docs = self._stored()
        dropped_locators = stage_with_broadcast_hint(
            self.decisions().filter("NOT kept").select("locator")
        )
        rows = docs.select(_row_locator(docs), F.struct("*").alias("row"))
        return rows.join(dropped_locators, "locator", "left_anti").select("row.*")

    def _stored(self) -> DataFrame:
        return self.spark.read.parquet(self.source)

    def _text(self) -> Column:
        return F.coalesce(F.col(self.text_col).cast("string"), F.lit(""))

    def _entries(self, docs: DataFrame) -> DataFrame:
        return docs.select(
            F.col(self.id_col).alias("id"),
            _row_locator(docs),
            F.length(self._text()).alias("n_chars"),
            F.sha2(_remove_whitespace(self._text()), 256).alias("text_sha256"),
            F.current_timestamp().alias("seen_at"),
        ).withColumn("key", F.unhex(F.substring("text_sha256", 1, self.key_digits)))

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Fetch the normalised `text` at each locator, reading only the referenced files."""
        docs, locators = self._stored(), stage(locators.distinct())
        # Safe to collect: this list is no larger than Spark's own file listing for the source.
        files = [
            row.file for row in locators.select("locator.file").distinct().collect()
        ]
        pruned_docs = docs.filter(
            docs.metadataColumn("_metadata")["file_path"].isin(files)
        )
        texts = pruned_docs.select(_row_locator(docs), self._text().alias("text"))
        return stage(
            texts.join(
                stage_with_broadcast_hint(locators), "locator", "left_semi"
            ).withColumn("text", _remove_whitespace(F.col("text")))
        )

    def _record_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Verify key matches against each key's first occurrence, and log all rows of the batch idempotently."""
        target_path = f"{self.folder}/sightings/{batch_id}"
        if exists(self.spark, target_path):
            return
        first_occurrences = batch.filter("holder IS NOT NULL").select("key", "holder")
        new_rows = stage(
            join_on(
                batch.filter("holder IS NULL").drop("holder"),
                first_occurrences,
                ["key"],
            ).drop("key")
        )
        key_matches = new_rows.filter("locator != holder.locator").selectExpr(
            "locator", "holder.locator AS held_at"
        )
        texts = self._fetch(
            key_matches.selectExpr("explode(array(locator, held_at)) AS locator")
        )
        collisions = (
            join_on(
                key_matches.join(texts, "locator"),
                texts.toDF("held_at", "held_text"),
                ["held_at"],
            )
            .filter("text != held_text")
            .select("locator", "text")
        )
        scratch_folder = ScratchFolder(self.spark, "sightings", parent=self.folder)
        self._sighting(
            new_rows.join(collisions, "locator", "left"), F.col("text")
        ).write.parquet(scratch_folder.path)
        scratch_folder.publish(target_path)

    @staticmethod
    def _sighting(new_rows: DataFrame, colliding_text: Column) -> DataFrame:
        is_duplicate = (
            F.col("locator") != F.col("holder.locator")
        ) & colliding_text.isNull()
        copy_of = F.when(is_duplicate, F.col("holder.id")).alias("copy_of")
        return new_rows.select(
            "id",
            "locator",
            "n_chars",
            "text_sha256",
            copy_of,
            colliding_text.alias("colliding_text"),
        )


def _row_locator(docs: DataFrame) -> Column:
    metadata = docs.metadataColumn("_metadata")
    return F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    ).alias("locator")


def _remove_whitespace(text: Column) -> Column:
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), _WHITE_SPACE, text)


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one row per group of duplicate texts, as chosen by `ExactDeduplicator`, with all its columns.

    The rows are first written to the shared folder, because the stream needs a file source and locators need stable paths.
    """
    folder = new_scratch_path(docs.sparkSession, "exact-copies")
    docs.select(F.struct("*").alias("doc")).write.parquet(f"{folder}/landed")
    deduplicator = ExactDeduplicator(
        docs.sparkSession,
        f"{folder}/landed",
        folder,
        f"doc.{id_col}",
        f"doc.{text_col}",
    )
    deduplicator.catch_up()
    return deduplicator.survivors().select("doc.*")
