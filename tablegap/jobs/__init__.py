"""Built-in jobs. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

Jobs that persist a table also take an `output` directory, which defaults to a new one under
`spark.checkpoint.dir`. Each job cleans up its intermediate tables, except those its result reads
from. Where a job can be expressed in plain SQL, `sql/` contains a DuckDB reference query to test
against on small tables.
"""

from importlib.resources import files

from pyspark.sql import SparkSession

from tablegap.plans.staging import new_scratch_path


def output_folder(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_path(spark, "output")


def job_sql(job_name: str) -> str:
    """Return the DuckDB reference query for `job_name`."""
    return (files(__name__) / "sql" / f"{job_name}.sql").read_text()
