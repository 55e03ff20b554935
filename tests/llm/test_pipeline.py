"""The insults in this file are synthetic test data."""

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tablegap.llm.jobs import END_ID, TOKENIZER
from tablegap.llm.tokens import get_tokenizer_path
from tablegap.plans.staging import new_scratch_path, stage
from tests.helpers import normalize_rows, create_df, parametrize_plans
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    edge_case_documents,
    check_and_drop_extra_columns,
    random_text,
)


def write_tables(spark, rows, toxic_ids):
    tables_dir = new_scratch_path(spark, "tables")
    documents(spark, rows).write.parquet(f"{tables_dir}/documents.parquet")
    labels = [(row[0], int(row[0] in toxic_ids)) for row in rows[::2]]
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{tables_dir}/labels.parquet"
    )
    return tables_dir


def corpus_with_known_defects():
    rng = random.Random(0)
    clean = [(i, random_text(rng, 120), "abc"[i % 3]) for i in range(90)]
    toxic = [
        (100 + i, f"{random_text(rng, 60)} {('idiot', '1d10t')[i % 2]}", "a")
        for i in range(20)
    ]
    exact_dups = [
        (200 + doc_id, text.replace(" ", "", 3), "b") for doc_id, text, _ in clean[:10]
    ]
    near_dups = [
        (300 + doc_id, apply_random_edits(rng, text, 1), "c")
        for doc_id, text, _ in clean[5:15]
    ]
    return clean, toxic, exact_dups, near_dups


@parametrize_plans("usual")
def test_each_stage_removes_only_its_target_defects(spark):
    (clean, toxic, exact_dups, near_dups), edge_cases = (
        corpus_with_known_defects(),
        edge_case_documents(),
    )
    tables_dir = write_tables(
        spark,
        clean + toxic + exact_dups + near_dups + edge_cases,
        {row[0] for row in toxic},
    )
    docs_df = spark.read.parquet(f"{tables_dir}/documents.parquet")
    outputs = {}
    for name, run_stage in corpus_pipeline.STAGES:
        outputs[name] = docs_df = stage(run_stage(spark, docs_df, tables_dir))

    exact_deduped = [
        row for i, row in enumerate(edge_cases) if i not in (0, 1, 4, 6, 8)
    ]
    near_deduped = [row for row in exact_deduped if row != edge_cases[3]]
    assert normalize_rows(
        check_and_drop_extra_columns(outputs["toxicity"])
    ) == normalize_rows(clean + exact_dups + near_dups + edge_cases)
    assert normalize_rows(
        check_and_drop_extra_columns(outputs["exact_dedup"])
    ) == normalize_rows(clean + near_dups + exact_deduped)
    assert normalize_rows(
        check_and_drop_extra_columns(outputs["near_dedup"])
    ) == normalize_rows(clean + near_deduped)
    mixed_counts = Counter(check_and_drop_extra_columns(outputs["mixing"]))
    assert set(mixed_counts) <= set(clean + near_deduped) and all(
        mixed_counts[row] == 3 for row in clean if row[2] != "c"
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    sequences = outputs["packing"].collect()
    expected_ids = [
        i
        for row in mixed_counts.elements()
        for i in [*tokenizer.encode(row[1], add_special_tokens=False).ids, END_ID]
    ]
    assert Counter(
        np.frombuffer(b"".join(row.ids for row in sequences), "<u2").tolist()
    ) == Counter(expected_ids)
    assert max(row.n_tokens for row in sequences) == 1024


@pytest.mark.parametrize(
    "rows", [[(7, "the only text", None)] * 2, []], ids=["repeated_row", "empty"]
)
@parametrize_plans("usual")
def test_pipeline_runs_end_to_end_on_minimal_input(spark, rows):
    sequences_df = corpus_pipeline.run(spark, write_tables(spark, rows, set()))
    assert normalize_rows(
        sequences_df.select("sequence_id", "doc_ids", "n_tokens")
    ) == [(0, [7], 4)] * bool(rows)
