"""Incremental, exactly-once ingestion of CSV files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegap.functions.parsing import parsed
from tablegap.plans.staging import union_all
from tablegap.sources.csv import CsvFolder, file_name, text_fields


def ingest_new_files(
    spark: SparkSession,
    folders: Mapping[str, CsvFolder],
    columns: Mapping[str, str],
    output_dir: str,
) -> DataFrame:
    """Append the rows of files not yet ingested to the table in `output_dir`, and return that table.

    `columns` gives the names and types of the leading fields; values that fail to parse become null.
    """
    typed_cols = [
        parsed(F.col(f"_c{i}"), dtype).alias(name)
        for i, (name, dtype) in enumerate(columns.items())
    ]
    stream_df = union_all(
        spark.readStream.options(**folder.file_options())
        .csv(folder.path, schema=text_fields(len(columns)))
        .select(F.lit(name).alias("folder"), file_name(), *typed_cols)
        for name, folder in folders.items()
    )
    writer = stream_df.writeStream.format("parquet").option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    writer.trigger(availableNow=True).start(f"{output_dir}/rows").awaitTermination()
    return spark.read.schema(stream_df.schema).parquet(f"{output_dir}/rows")
