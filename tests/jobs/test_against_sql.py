from pathlib import Path

import duckdb
import pytest

from tablegap.jobs import job_sql, runs, streams
from tests.helpers import normalize_rows
from tests.jobs.tables import parametrize_jobs


@pytest.fixture(scope="module")
def database(data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        yield connection


@parametrize_jobs(streams.stream_label_overlap)
def test_streaming_overlaps_match_batch_sql(result, database):
    assert normalize_rows(result) == normalize_rows(
        database.sql(job_sql("label_overlap")).fetchall()
    )
