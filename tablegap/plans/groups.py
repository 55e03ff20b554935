"""Utilities for detecting oversized groups and processing them separately."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tablegap.plans.joins import join_on
from tablegap.plans.limits import PIECE_ROWS
from tablegap.plans.staging import LoopState, row_count, collect_scalar, stage

# A reduction is repeated while each pass leaves at most this fraction of the rows.
SHRINK_RATIO_THRESHOLD = 0.9

Reduction = Callable[[DataFrame], tuple[DataFrame | None, DataFrame]]


def has_group_over(df: DataFrame, keys: Sequence[str], rows: int) -> bool:
    """Return whether any group has more than `rows` rows. If `keys` is empty, `df` is a single group."""
    if row_count(df) <= rows:
        return False
    return not keys or collect_scalar(df.groupBy(*keys).count(), "max(count)") > rows


def split_groups_by_size(
    df: DataFrame, keys: Sequence[str], rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups of at most `rows` rows and larger groups (staged, or None if there are none)."""
    if row_count(df) <= rows:
        return df, None
    large_groups = stage(df.groupBy(*keys).count().filter(f"count > {rows}"))
    if not row_count(large_groups):
        return df, None
    return join_on(df, large_groups, keys, "left_anti"), stage(
        join_on(df, large_groups, keys, "left_semi")
    )


def reduce_iteratively(
    df: DataFrame, keys: Sequence[str], reduction: Reduction, down_to: int | None = None
) -> tuple[list[DataFrame], DataFrame]:
    """Repeat `reduction`, which splits rows into resolved and remaining ones, while each pass removes enough rows.

    Returns the rows resolved by each pass and the staged remainder. Stops once no group exceeds `down_to` rows
    (`PIECE_ROWS` by default). Only the latest remainder is kept, so `reduction` must stage the rows it resolves.
    """
    df = stage(df)
    resolved_dfs = []
    is_shrinking = True
    state = LoopState()
    while is_shrinking and has_group_over(
        df, keys, PIECE_ROWS.of(df) if down_to is None else down_to
    ):
        resolved, remaining = reduction(df)
        resolved_dfs.append(resolved)
        previous_count = row_count(df)
        df = state.save(remaining)
        is_shrinking = row_count(df) <= SHRINK_RATIO_THRESHOLD * previous_count
    return resolved_dfs, df
