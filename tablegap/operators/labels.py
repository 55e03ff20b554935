"""Align arbitrary labels, such as cluster IDs, by the values they share.

Here `x` is the value and `y` is its label. A null label is treated as a regular label, while a null
value never counts as shared. The side with more rows is relabelled, or A if the row counts are equal.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.operators.label_pairing import (
    pair_labels_dense,
    pair_labels_sparse,
    count_shared_values,
)
from tablegap.operators.sides import (
    quoted,
    union_sides,
    sum_counts_by,
    count_cells,
    unpack_scope,
)
from tablegap.operators.twins import merge_equivalent_keys, should_merge_keys
from tablegap.operators.value_matching import value_scores
from tablegap.plans.groups import split_groups_by_size
from tablegap.plans.joins import broadcast_if_small, join_on, pair_join
from tablegap.plans.limits import TASK_MAX_ROWS
from tablegap.plans.staging import row_count, stage
from tablegap.roles import Ties


def label_overlap(
    a: DataFrame, b: DataFrame, value: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the distinct values shared by each overlapping pair of `label_a` and `label_b`."""
    cells = count_cells(union_sides(a, b, by, x=value, y=label).filter("x IS NOT NULL"))
    overlaps_df = count_shared_values(
        cells.filter("rows_a > 0"), cells.filter("rows_b > 0"), pair_join
    )
    return unpack_scope(overlaps_df.toDF("scope", "label_a", "label_b", "overlap"), by)


def label_mapping(
    a: DataFrame,
    b: DataFrame,
    value: str,
    label: str,
    by: Sequence[str] = (),
    ties: Ties | str = Ties.FIRST,
) -> DataFrame:
    """Return the one-to-one label mapping with the greatest total overlap (see `find_best_mapping`)."""
    return unpack_scope(
        find_best_mapping(
            count_cells(union_sides(a, b, by, x=value, y=label)), Ties(ties)
        ),
        by,
    )


def relabel(
    frame: DataFrame, label: str, mapping: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Replace `label` with its `label_to` from `mapping`. Unmatched labels become null."""
    lookup_df = mapping.selectExpr(
        *map(quoted, by), f"label_from AS {quoted(label)}", "label_to AS _new_label"
    )
    joined_df = join_on(frame, lookup_df, [label, *by], "left")
    return joined_df.withColumn(label, F.col("_new_label")).drop("_new_label")


def find_best_mapping(cells: DataFrame, ties: Ties | str = Ties.FIRST) -> DataFrame:
    """Return one staged row per label of the `renamed_side`: `label_from`, `label_to`, `paired`, `overlap`.

    Every label on the side with fewer labels is paired, even with zero overlap. `ties` selects among
    equally good mappings, using the same rule regardless of label cardinality.
    """
    non_null_df = cells.filter("x IS NOT NULL")
    dense_labels_df, sparse_labels_df = split_groups_by_size(
        stage(sum_counts_by(cells, "y")), ["scope"], math.isqrt(TASK_MAX_ROWS.of(cells))
    )
    if sparse_labels_df is None:
        return stage(pair_labels_dense(dense_labels_df, non_null_df))
    large_scopes_df = stage(sparse_labels_df.select("scope").distinct())
    mapping_df = pair_labels_sparse(
        sparse_labels_df,
        join_on(non_null_df, large_scopes_df, ["scope"], "left_semi"),
        ties,
    )
    if row_count(dense_labels_df := stage(dense_labels_df)):
        mapping_df = mapping_df.unionByName(
            pair_labels_dense(
                dense_labels_df,
                join_on(non_null_df, large_scopes_df, ["scope"], "left_anti"),
            )
        )
    return stage(mapping_df)


def align_row_labels(
    rows: DataFrame, mapping_df: DataFrame | None = None, ties: Ties | str = Ties.FIRST
) -> DataFrame:
    """Return `rows` with the renamed side's `y` mapped to the other side's labels."""
    mapping_df = (
        find_best_mapping(count_cells(rows), ties) if mapping_df is None else mapping_df
    )
    lookup_df = mapping_df.selectExpr(
        "scope", "renamed_side = 'a' AS is_a", "label_from AS y", "label_to", "paired"
    )
    joined_df = join_on(
        rows,
        broadcast_if_small(lookup_df, row_count(mapping_df)),
        ["y", "is_a", "scope"],
        "left",
    )
    return joined_df.withColumn("y", F.expr("if(paired IS NULL, y, label_to)")).select(
        *rows.columns
    )


def align_cell_labels(
    cells: DataFrame, mapping_df: DataFrame | None = None
) -> DataFrame:
    """Align the labels in `cells` and re-aggregate the row counts."""
    rows = cells.selectExpr(
        "scope", "x", "y", "stack(2, true, rows_a, false, rows_b) AS (is_a, copies)"
    )
    mapping_df = find_best_mapping(cells) if mapping_df is None else mapping_df
    return count_cells(align_row_labels(rows.filter("copies > 0"), mapping_df))


def label_scores(
    cells: DataFrame,
    by: Sequence[str] = (),
    greedy: bool = False,
    ties: Ties | str = Ties.FIRST,
) -> DataFrame:
    """Compute the scores of `cells` under the label metric.

    With few labels, merging equivalent keys first greatly reduces the input to both alignment and matching.
    """
    cells = merge_equivalent_keys(cells) if should_merge_keys(cells) else cells
    return value_scores(
        align_cell_labels(cells, find_best_mapping(cells, ties)), by, greedy
    )
