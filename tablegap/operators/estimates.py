"""Low-cost approximations: sketch-based overlaps and sample-based scores."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.plans.joins import join_on, pair_join
from tablegap.plans.staging import stage

# A sketch keeps up to 2^14 hashes (128 KB), for a standard error of 0.8%.
_SKETCH_BITS = 14

_DRAWS_PER_ROW = 10_000
_SAMPLING_BUCKETS = 1_000_000


def build_label_sketches(
    df: DataFrame, value_col: str, keys: Sequence[str]
) -> DataFrame:
    """Build a bounded-size theta `sketch` of each group's distinct non-null values."""
    return df.groupBy(*keys).agg(
        F.theta_sketch_agg(value_col, _SKETCH_BITS).alias("sketch")
    )


def estimate_overlaps(
    a: DataFrame, b: DataFrame, label_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute `overlap_estimate` for each (`label_a`, `label_b`) pair from two `build_label_sketches` outputs."""
    sketches_a, sketches_b = (
        df.select(
            *by,
            F.col(label_col).alias(f"label_{side}"),
            F.col("sketch").alias(f"sketch_{side}"),
        )
        for df, side in ((a, "a"), (b, "b"))
    )
    estimate = F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b"))
    return pair_join(sketches_a, sketches_b, by).select(
        *by, "label_a", "label_b", estimate.alias("overlap_estimate")
    )


def find_skewed_keys(df: DataFrame, key: str, group_col: str, rows: int) -> DataFrame:
    """Stage and return the distinct `key` values whose row count exceeds `rows` in any `group_col` group."""
    return stage(
        df.groupBy(key, group_col)
        .count()
        .filter(f"count > {rows}")
        .select(key)
        .distinct()
    )


def sample_by_key(
    df: DataFrame,
    key: str,
    fraction: float,
    placeholders: Sequence = (),
    always: DataFrame | None = None,
) -> DataFrame:
    """Sample deterministically by `key`, keeping all or none of a key's rows and collapsing duplicates into counts.

    Rows with a null or placeholder key are sampled individually. Any other key in `always` is included
    with probability 1; pass skewed keys there, since sampling them would give estimates high variance.
    `sampled` is the number of rows selected, and `copies` is that count weighted by inverse probability.
    """
    threshold = round(fraction * _SAMPLING_BUCKETS)
    if not 0 < threshold <= _SAMPLING_BUCKETS:
        raise ValueError(f"fraction must lie between {1 / _SAMPLING_BUCKETS} and 1.")

    def build_sample_predicate(*hash_cols: str) -> str:
        return (
            f"pmod(xxhash64({', '.join(hash_cols)}), {_SAMPLING_BUCKETS}) < {threshold}"
        )

    is_missing_key = F.isnull(key) | F.col(key).isin(list(placeholders))
    required_keys = (df.select(key).limit(0) if always is None else always).filter(
        ~is_missing_key
    )
    batches = (
        join_on(df, required_keys.withColumn("_certain", F.lit(True)), [key], "left")
        .filter(is_missing_key | F.expr(f"_certain OR {build_sample_predicate(key)}"))
        .groupBy(*df.columns, "_certain")
        .count()
        .withColumn("start", F.expr(f"explode(sequence(1L, count, {_DRAWS_PER_ROW}))"))
        .withColumn("end", F.expr(f"least(start + {_DRAWS_PER_ROW - 1}, count)"))
        .repartition(*df.columns, "start")
    )
    row_sample_count = F.expr(
        f"size(filter(sequence(start, end), copy -> {build_sample_predicate('copy', *df.columns)}))"
    )
    sampled_count = F.when(is_missing_key, row_sample_count).otherwise(
        F.expr("end - start + 1")
    )
    divisor = math.gcd(threshold, _SAMPLING_BUCKETS)
    weight = F.when(F.col("_certain"), threshold // divisor).otherwise(
        _SAMPLING_BUCKETS // divisor
    )
    weighted = batches.withColumn("sampled", sampled_count).withColumn(
        "copies", weight * F.col("sampled")
    )
    return weighted.select(*df.columns, "sampled", "copies")
