"""Null-safe equi-joins with skew handling."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.plans.limits import LOOKUP_MAX_ROWS, SLICE_ROWS, estimate_num_partitions
from tablegap.plans.staging import is_staged, row_count, collect_scalar, stage

Join = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint if `rows`, an upper bound on the size of `df`, is within the broadcast limit."""
    return F.broadcast(df) if rows <= LOOKUP_MAX_ROWS.of(df) else df


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality, keeping the left copy of each key.

    Null-safe keys get their own shuffle instead of reusing that of an adjacent aggregation,
    which allows adaptive query execution to split a skewed key across tasks.
    """
    if is_staged(right):
        right = broadcast_if_small(right, row_count(right))
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), F.expr(condition), how)
    return joined.drop(*right_aliases.values())


def pair_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner `join_on`, salting skewed keys.

    Salting both sides splits the pairs of a skewed key into square tiles that are joined independently.
    The salt is a hash of the row's contents, so each side should include a row id.
    """
    pairs_per_tile = SLICE_ROWS.of(left)
    tile_size = math.isqrt(pairs_per_tile)
    tagged_keys = left.select(*keys, F.lit(True).alias("_left")).unionByName(
        right.select(*keys, F.lit(False).alias("_left"))
    )
    skewed_keys = stage(
        tagged_keys.groupBy(*keys)
        .agg(
            F.expr("double(count_if(_left)) * count_if(NOT _left) AS _pairs"),
            F.expr(f"ceil(count_if(_left) / {tile_size}) AS _down"),
            F.expr(f"ceil(count_if(NOT _left) / {tile_size}) AS _across"),
        )
        .filter(f"_pairs > {pairs_per_tile}")
    )
    if not row_count(skewed_keys):
        return join_on(left, right, keys)

    num_partitions = estimate_num_partitions(
        left, collect_scalar(skewed_keys, "sum(_pairs)"), 16 * pairs_per_tile
    )
    salted_key = F.struct(
        *[F.col(key).cast(skewed_keys.schema[key].dataType) for key in keys],
        "_down",
        "_across",
    )

    def add_salted_key(df: DataFrame, salt_col: str, explode_col: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(*df.columns), F.coalesce(salt_col, F.lit(1)))
        return (
            join_on(df, skewed_keys, keys, "left")
            .withColumn(salt_col, salt)
            .withColumn(
                explode_col,
                F.expr(f"explode(sequence(0, coalesce({explode_col}, 1) - 1))"),
            )
            .select(*df.columns, salted_key.alias("_tile"))
            .repartition(num_partitions, "_tile")
        )

    salted_right = add_salted_key(right, "_across", "_down").drop(*keys)
    return (
        add_salted_key(left, "_down", "_across")
        .join(salted_right, "_tile")
        .drop("_tile")
    )
