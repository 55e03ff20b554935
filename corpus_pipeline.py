"""Preprocess raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve the input columns, including user-defined ones. Text is never truncated, null text is treated as empty,
ids may be null or duplicated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tablegap.llm.exact_dedup import drop_exact_duplicates
from tablegap.llm.jobs import SEQUENCE_TOKENS, training_pieces, weighted_mix
from tablegap.llm.near_dedup import drop_near_duplicates
from tablegap.llm.packing import assemble_sequences, pack_pieces
from tablegap.llm.toxicity import drop_toxic, fit_toxicity
from tablegap.plans.staging import LoopState, temporary_stages, tidy
from tablegap.session import build_session
from tablegap.sources.tables import load_table


@tidy
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring >= 0.5 under a model trained on `labels`. Keep all rows if no label is toxic."""
    return drop_toxic(docs, fit_toxicity(docs, load_table(spark, sf_dir, "labels")))


@tidy
def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring whitespace differences. Keep the longest, breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


@tidy
def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


@tidy
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to each source's target weight. Texts with no words are dropped."""
    return weighted_mix(docs).documents()


@tidy
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence, with its `doc_ids` and its token `ids` encoded as little-endian 16-bit integers."""
    return assemble_sequences(
        pack_pieces(training_pieces(docs, id_bytes=2), SEQUENCE_TOKENS)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each result is checkpointed to shared storage, replacing the previous one."""
    docs = load_table(spark, sf_dir, "documents")
    state = LoopState()
    for _, transform in STAGES:
        with temporary_stages():
            docs = state.save(transform(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed sequences")
    args = parser.parse_args()
    with temporary_stages():
        run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
