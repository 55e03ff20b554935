"""Loaders for the Parquet tables used by the built-in jobs."""

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_register(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the clean and noisy versions of the person records."""
    return load_table(spark, data_dir, "records_clean"), load_table(
        spark, data_dir, "records_noisy"
    )
