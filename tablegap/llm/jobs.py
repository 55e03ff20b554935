"""Corpus processing jobs with production settings, run against a directory of Parquet tables."""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegap.llm.byte_pairs import decode_ids, encode_texts, packed_ids, read_ranks
from tablegap.llm.chat import format_conversations
from tablegap.llm.class_model import fit_class_model, score_texts
from tablegap.llm.exact_dedup import ExactDeduplicator
from tablegap.llm.fingerprints import fingerprint
from tablegap.llm.lexical_search import search_documents
from tablegap.llm.licences import scan_licences
from tablegap.llm.mixing import Mixture, Source, mix_sources
from tablegap.llm.near_dedup import near_duplicate_groups
from tablegap.llm.packing import pack_pieces
from tablegap.llm.tokens import tokenize_and_split, get_tokenizer_path
from tablegap.llm.toxicity import fit_toxicity, score_toxicity
from tablegap.llm.urls import classify_urls, url_path
from tablegap.llm.vector_codes import compress_vectors, fit_codebooks
from tablegap.plans.joins import join_on
from tablegap.plans.staging import new_scratch_path, stage, tidy
from tablegap.sources.tables import load_table

SEQUENCE_TOKENS = 1024
TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
END_ID = 2

SOURCE_WEIGHTS = (5, 2, 1)

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Assignment is deterministic; null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def weighted_mix(docs: DataFrame) -> Mixture:
    """Build a mixture with the word count of `docs`, cycling source weights 5, 2, 1 and using at most three epochs."""

    def get_weights(sources: list[Source]) -> list[int]:
        return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))

    return mix_sources(docs, get_weights, share=1.0, max_epochs=3)


def training_pieces(docs: DataFrame, id_bytes: int) -> DataFrame:
    return tokenize_and_split(
        docs, get_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_ID, id_bytes
    )


@tidy
def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licences(load_table(spark, data_dir, "documents"))


@tidy
def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based bigram model, holding out one seventh of the corpus from training."""
    docs = load_table(spark, data_dir, "documents")
    is_held_out = in_fold(7, 2)
    model = fit_class_model(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


@tidy
def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, even if obfuscated. One fifth of the labels are held out from training."""
    docs = load_table(spark, data_dir, "documents")
    is_held_out = in_fold(5, 0)
    model = fit_toxicity(
        docs, load_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


@tidy
def exact_duplicates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run streaming exact deduplication and report which row is retained for each document's text.

    Reruns with the same `output` are incremental and process only newly added files.
    """
    source_path = f"{data_dir.rstrip('/')}/documents.parquet"
    deduplicator = ExactDeduplicator(
        spark, source_path, output or new_scratch_path(spark, "exact-copies")
    )
    deduplicator.catch_up()
    return deduplicator.decisions().drop("locator")


@tidy
def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece a position in a training sequence, replacing its token ids with a checksum."""
    pieces = training_pieces(load_table(spark, data_dir, "documents"), id_bytes=4)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


@tidy
def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as training windows with loss masks."""
    return format_conversations(load_table(spark, data_dir, "conversations"))


@tidy
def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a short, edit-tolerant fingerprint for each document."""
    return load_table(spark, data_dir, "documents").select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


@tidy
def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with a five-word shingle similarity of at least 0.75, and keep the first of each group."""
    return near_duplicate_groups(load_table(spark, data_dir, "documents"))


@tidy
def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by a matching rule, falling back to its path template.

    The last number in the path is treated as the page's `doc_id`. The page is marked as unwanted if that document is
    labelled toxic or low quality. Unlabelled pages do not contribute to training.
    """
    doc_id = F.regexp_extract(
        url_path(F.col("url")), "(?<![0-9])([0-9]++)[^0-9]*+$", 1
    ).try_cast("long")
    pages = load_table(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    is_unwanted = F.expr(
        "max(coalesce(toxic = 1 OR quality = 0, toxic = 1, quality = 0)) AS unwanted"
    )
    labels = (
        load_table(spark, data_dir, "labels")
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(is_unwanted)
    )
    return classify_urls(join_on(pages, labels, ["doc_id"], "left"), URL_RULES)


@tidy
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights, and report the number of words sampled from each document."""
    return weighted_mix(load_table(spark, data_dir, "documents")).report()


@tidy
def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to four bytes, and report the quantization error per vector and per label."""
    embeddings = load_table(spark, data_dir, "embeddings").select(
        "vec_id", "label", "embedding"
    )
    codebooks = fit_codebooks(embeddings)
    codes = stage(compress_vectors(embeddings, codebooks))
    label_errors = stage(
        codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    return join_on(codes, label_errors, ["label"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


@tidy
def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top ten documents for each benchmark item as the likeliest sources of contamination."""
    return search_documents(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )


@tidy
def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of the token ids and decoded bytes."""
    ranks = read_ranks(get_tokenizer_path(RANKS))
    return decode_ids(
        encode_texts(load_table(spark, data_dir, "documents"), ranks), ranks
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(packed_ids("ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


JOBS = (
    document_licences,
    document_perplexity,
    document_toxicity,
    exact_duplicates,
    packed_pieces,
    chat_windows,
    document_fingerprints,
    near_duplicates,
    url_verdicts,
    source_mix,
    embedding_codes,
    benchmark_search,
    token_round_trip,
)
