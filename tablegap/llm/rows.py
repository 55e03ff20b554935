"""Spark helpers that process documents through narrow rows to minimise shuffling of the text."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablegap.plans.joins import join_on
from tablegap.plans.limits import SLICE_ROWS, ConfigurableLimit
from tablegap.plans.staging import row_count, new_scratch_path, stage

# Maximum row count for broadcasting a table with a few small columns. Larger tables use a shuffle join.
NARROW_ROWS = ConfigurableLimit("spark.tablegap.narrowRows", 500_000)

_SLICES_PER_PARTITION = 8
_MAX_TABLE_BUCKETS = 100_000
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 8 MB, unless the session already sets a limit.

    Text rows fill Spark's default batches, and each task holds several copies of a batch outside the executor heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "8m")


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, converting nulls to empty strings and replacing invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def stage_with_broadcast_hint(df: DataFrame) -> DataFrame:
    """Stage a narrow table of keys and numbers, adding a broadcast hint if its row count is within `NARROW_ROWS`."""
    df = stage(df)
    return F.broadcast(df) if row_count(df) <= NARROW_ROWS.of(df) else df


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def stage_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Stage `df` bucketed by `key`, so grouping by it needs no shuffle. The catalog entry is dropped immediately."""
    spark = df.sparkSession
    table_name = f"tablegap_{uuid.uuid4().hex}"
    writer = df.write.format("parquet").bucketBy(
        min(num_buckets, _MAX_TABLE_BUCKETS), key
    )
    writer.saveAsTable(table_name, path=new_scratch_path(spark, "bucketed"))
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a composite key from the id and a content hash, to distinguish rows with null or duplicate ids."""
    content_hash = F.xxhash64(*content_cols, *[F.isnull(name) for name in content_cols])
    return F.struct(F.col(id_col).alias("id"), content_hash.alias("content"))


def select_rows_by_key(
    docs: DataFrame, key: Column, decisions: DataFrame, copies: Column
) -> DataFrame:
    """Return `copies` rows of `docs` per key, preserving all columns regardless of their names.

    `copies` is an aggregate over `decisions`, which has a `key` column and one row per row of `docs`.
    Rows with the same key are treated as interchangeable.
    """
    key_counts = decisions.groupBy("key").agg(
        F.count("*").alias("given"), copies.alias("copies")
    )
    selected_keys = stage(key_counts.filter("copies > 0"))
    keyed_docs = docs.select(key.alias("key"), F.struct("*").alias("row"))
    selected_rows = keyed_docs.join(
        stage_with_broadcast_hint(selected_keys).filter("given = 1"), "key"
    )
    if not selected_keys.filter("given > 1").isEmpty():
        duplicates = keyed_docs.join(
            stage_with_broadcast_hint(selected_keys).filter("given > 1"), "key"
        )
        selected_rows = selected_rows.unionByName(duplicates.dropDuplicates(["key"]))
    return selected_rows.select("row", F.expr("explode(sequence(1, copies))")).select(
        "row.*"
    )


def add_cumulative_offsets(
    staged_df: DataFrame,
    group_col: str,
    size_expr: str,
    order_hash: Column,
    ties: Sequence[str],
) -> DataFrame:
    """Add `before`, the exclusive running total of `size_expr` per group, ordered by the 64-bit `order_hash` and `ties`.

    Each group is split into slices by the leading bits of the hash, and slices are summed independently, so this scales
    to groups of any size. The result does not depend on the number of slices.
    """
    num_slices = max(
        _SLICES_PER_PARTITION * get_shuffle_partitions(staged_df),
        row_count(staged_df) // SLICE_ROWS.of(staged_df),
    )
    sliced = staged_df.withColumns(
        {
            "_hash": order_hash,
            "_slice": F.shiftright(order_hash, 64 - num_slices.bit_length()),
        }
    )

    def sum_preceding(
        value_expr: str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(F.expr(value_expr)).over(window) - F.expr(value_expr)

    slice_offsets = (
        sliced.groupBy(group_col, "_slice")
        .agg(F.sum(F.expr(size_expr)).alias("_total"))
        .select(
            group_col,
            "_slice",
            sum_preceding("_total", [group_col], ["_slice"]).alias("_carry"),
        )
    )
    local_offsets = sliced.withColumn(
        "before", sum_preceding(size_expr, [group_col, "_slice"], ["_hash", *ties])
    )
    joined = join_on(local_offsets, slice_offsets, [group_col, "_slice"])
    return joined.withColumn("before", F.expr("before + _carry")).drop(
        "_hash", "_slice", "_carry"
    )
