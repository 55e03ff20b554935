import hashlib
import random
import re
from collections import defaultdict

import pytest

from tablegap.llm.exact_dedup import ExactDeduplicator, drop_exact_duplicates
from tablegap.plans.staging import new_scratch_path
from tests.helpers import normalize_rows, parametrize_plans
from tests.llm.corpora import (
    documents,
    nulls_last_key,
    edge_case_documents,
    check_and_drop_extra_columns,
    random_text,
)


def copies(seed, first_id):
    rng = random.Random(seed)
    texts = [random_text(random.Random(text_seed), 6) for text_seed in range(40)]
    separators = [" ", "", "  ", "\t\n", "\v\f\r", "\u00a0"]
    return [
        (first_id + i, rng.choice(texts).replace(" ", rng.choice(separators)), "a")
        for i in range(120)
    ]


def group_duplicates(rows):
    """Group rows by normalised text, with the row to keep first in each group."""
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (-len(row[1] or ""), nulls_last_key(row[0]))
    ):
        groups[re.sub(r"[\x20\x09-\x0D]", "", row[1] or "")].append(row)
    return groups


def expected_decisions(rows):
    return normalize_rows(
        (
            row[0],
            group[0][0],
            len(group),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in group_duplicates(rows).items()
        for rank, row in enumerate(group)
    )


@pytest.mark.parametrize(
    "key_digits", [64, 1], ids=["full_digests", "colliding_digests"]
)
@parametrize_plans("usual")
def test_dedup_state_persists_across_stream_restarts(spark, key_digits):
    base_dir, rows, log_rows = new_scratch_path(spark, "test"), [], set()
    for batch in (copies(0, 500), copies(1, 0) + edge_case_documents(), []):
        if batch:
            documents(spark, batch).write.mode("append").parquet(f"{base_dir}/a table")
        rows += batch
        deduplicator = ExactDeduplicator(
            spark, f"{base_dir}/a table", base_dir, key_digits=key_digits
        )
        deduplicator.catch_up()
        assert normalize_rows(
            deduplicator.decisions().drop("locator")
        ) == expected_decisions(rows)
        assert log_rows <= (log_rows := set(deduplicator.sightings().collect()))

    state_df = spark.read.format("statestore").load(f"{base_dir}/state")
    assert state_df.count() == len({row.text_sha256[:key_digits] for row in log_rows})
    assert "RocksDB" in "".join(
        row.value for row in spark.read.text(f"{base_dir}/state/offsets/0").collect()
    )
    digests = {(row.id, row.text_sha256) for row in log_rows}
    assert all(
        (row.copy_of, row.text_sha256) in digests
        for row in log_rows
        if row.copy_of is not None
    )
    assert any(
        row.id in range(120) and row.copy_of in range(500, 620) for row in log_rows
    )


@pytest.mark.parametrize(
    "rows", [copies(2, 0) + edge_case_documents(), []], ids=["odd", "empty"]
)
@parametrize_plans("usual")
def test_keeps_one_row_per_normalised_text(spark, rows):
    deduplicated = check_and_drop_extra_columns(
        drop_exact_duplicates(documents(spark, rows))
    )
    assert normalize_rows(deduplicated) == normalize_rows(
        group[0] for group in group_duplicates(rows).values()
    )
