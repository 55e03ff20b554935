"""Utilities for running streaming queries and replaying a table as a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablegap.plans.folders import ScratchFolder, exists, make_folder
from tablegap.plans.staging import new_scratch_path, temporary_stages

BatchHandler = Callable[[DataFrame, int], object]

NUM_REPLAY_BATCHES = 3


def start_stream(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    output_mode: str = "append",
    **trigger: bool | str,
) -> StreamingQuery:
    """Start a query that resumes from `checkpoint` and passes each micro-batch to `handler` on the given trigger."""
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so it can be read repeatedly, and with the caller's session config.
        with temporary_stages():
            batch_df.write.parquet(batch_path := new_scratch_path(spark, "batch"))
            handler(spark.read.schema(batch_df.schema).parquet(batch_path), batch_id)

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    return (writer.trigger(**trigger) if trigger else writer).start(
        outputMode=output_mode
    )


def catch_up(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Process all data that has arrived since the last run, then stop."""
    start_stream(
        stream_df, handler, checkpoint, output_mode, availableNow=True
    ).awaitTermination()


def write_once(
    spark: SparkSession, folder: str, name: str, write_fn: Callable[[str], object]
) -> str:
    """Atomically write `folder/name` using `write_fn` unless it already exists, and return its path."""
    if not exists(spark, f"{folder}/{name}"):
        staging_dir = ScratchFolder(spark, "unfinished", parent=folder)
        make_folder(spark, staging_dir.path)
        write_fn(staging_dir.path)
        staging_dir.publish(f"{folder}/{name}")
    return f"{folder}/{name}"


def replay(
    df: DataFrame, handler: BatchHandler, folder: str, arrival: str = "xxhash64(*)"
) -> None:
    """Backfill by replaying `df` in batches, resuming the stream for each one.

    `arrival` is a non-null numeric SQL expression that orders the rows. The default order is pseudorandom.
    Rerunning with the same `folder` resumes from the checkpoint without redelivering rows.
    """
    spark = df.sparkSession
    quantiles = [i / NUM_REPLAY_BATCHES for i in range(1, NUM_REPLAY_BATCHES)]
    # The bounds are approximate, so a resumed run must reuse the stored ones to get the same split.
    bounds_df = df.select(
        F.percentile_approx(F.expr(arrival), quantiles, 100).alias("bounds")
    )
    bounds_path = write_once(
        spark, folder, "delivery-bounds", bounds_df.write.mode("append").parquet
    )
    bounds = (
        spark.read.schema(bounds_df.schema).parquet(bounds_path).first().bounds or []
    )
    batch_index = sum(
        ((F.expr(arrival) > bound).cast("int") for bound in bounds), F.lit(0)
    )
    for i in range(NUM_REPLAY_BATCHES):
        write_once(
            spark,
            folder,
            f"landing/{i}",
            df.filter(batch_index == i).write.mode("append").parquet,
        )
        stream_df = spark.readStream.schema(df.schema).parquet(
            f"{folder}/landing", recursiveFileLookup=True
        )
        catch_up(stream_df, handler, f"{folder}/checkpoint")
