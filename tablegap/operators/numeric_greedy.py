"""Greedy (closest-first) matching under the numeric metric, without enumerating all pairs.

On a single line, two rows can only match once all rows between them are matched. Given a running
sum of +1 per A row and -1 per B row, matched rows share the same *level* of that sum. Even a line
that holds most of the table can therefore be partitioned into levels that are matched independently.

Where a key line competes with the common line, within-key pairs are chosen speculatively, the remaining rows are
matched on the common line, and the result is validated and repaired (see `numeric_envy`). All pairs before the first
blocking pair are final, as are uncontested pairs (see `numeric_rivals`).
"""

import math
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.functions.distances import gap_cost
from tablegap.functions.keys import node_key
from tablegap.graph.lines import with_line_columns
from tablegap.matchers.edge_table import EDGE_COLUMNS
from tablegap.operators.numeric_envy import find_blocking_pairs
from tablegap.operators.numeric_rivals import (
    LINE_ORDER,
    LINE_KEYS,
    ROW_KEYS,
    find_uncontested_pairs,
    with_nearest,
)
from tablegap.operators.numeric_scale import (
    filter_measurable_rows,
    expand_to_key_and_common_lines,
)
from tablegap.plans.groups import (
    has_group_over,
    reduce_iteratively,
    split_groups_by_size,
)
from tablegap.plans.joins import join_on
from tablegap.plans.limits import PIECE_ROWS, TASK_MAX_ROWS
from tablegap.plans.scans import (
    RunningAggregate,
    add_row_numbers,
    add_running_aggregates,
)
from tablegap.plans.staging import row_count, stage, union_all
from tablegap.plans.tasks import GroupBatch, apply_per_group

_LEVEL_KEYS = ["level", *LINE_KEYS]

# Keep repairing a speculative matching while each pass leaves at most this fraction of its blocking pairs.
_REPAIR_THRESHOLD = 0.7


def numeric_greedy_matches(rows: DataFrame) -> DataFrame:
    """Return the pairs of a greedy matching as `scope`, `id_a`, `id_b` and `distance`."""
    free, matches = stage(filter_measurable_rows(stage(rows))), []

    def commit_pairs(pairs: DataFrame) -> DataFrame:
        matches.append(stage(pairs))
        return stage(_drop_matched_rows(free, matches[-1]))

    # Up to distance 0.5, only rows with the same key compete.
    keyed = free.filter("x IS NOT NULL").withColumn("deadline", F.lit(0.5))
    free = commit_pairs(_match_levels(_assign_levels(keyed, row_count(free))))
    while has_group_over(free, ["scope"], PIECE_ROWS.of(free)):
        new_matches, free = reduce_iteratively(free, ["scope"], _match_in_parallel)
        matches += new_matches
        if not has_group_over(free, ["scope"], PIECE_ROWS.of(free)):
            break
        # If speculation keeps failing, match a batch of the closest rows sequentially before retrying.
        candidates = stage(
            _neighbours(_assign_levels(expand_to_key_and_common_lines(free)))
        )
        free = stage(
            join_on(
                free,
                stage(candidates.select("scope").distinct()),
                ["scope"],
                "left_semi",
            )
        )
        free = commit_pairs(_sweep(_select_next_batch(free, candidates)))
    return union_all(
        [*matches, _sweep(free.withColumn("deadline", F.lit(1.0)), row_count(free))]
    )


def _match_in_parallel(free: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Match validated speculative pairs, then uncontested pairs, and return them with the remaining rows.

    A scope is dropped from the remaining rows once either side is exhausted.
    """
    speculative_pairs = stage(_match_speculatively(free))
    free = stage(_drop_matched_rows(free, speculative_pairs))
    uncontested_pairs = stage(find_uncontested_pairs(free))
    free = _drop_matched_rows(free, uncontested_pairs)
    active_scopes = (
        free.groupBy("scope")
        .agg(F.expr("any(is_a) AND any(NOT is_a) AS open"))
        .filter("open")
    )
    return speculative_pairs.unionByName(uncontested_pairs), join_on(
        free, stage(active_scopes), ["scope"], "left_semi"
    )


def _members(pairs: DataFrame, *extra_exprs: str) -> DataFrame:
    return pairs.selectExpr(
        "scope", "stack(2, true, id_a, false, id_b) AS (is_a, id)", *extra_exprs
    )


def _drop_matched_rows(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    return join_on(rows, _members(pairs), ROW_KEYS, "left_anti")


def _assign_levels(rows: DataFrame, max_rows: int | None = None) -> DataFrame:
    running_totals = add_running_aggregates(
        rows,
        LINE_KEYS,
        LINE_ORDER,
        max_rows,
        level=RunningAggregate("sum", "if(is_a, 1, -1)"),
        place=RunningAggregate("sum", "1"),
    )
    return running_totals.withColumn("level", F.expr("level + int(NOT is_a)"))


def _match_speculatively(free: DataFrame) -> DataFrame:
    """Return a speculative matching up to its first blocking pair, initially assuming no more within-key pairs."""
    max_rows = row_count(free)
    prev_blocking_count = math.inf
    within_key_pairs = free.limit(0).selectExpr(
        "scope", "id AS id_a", "id AS id_b", "0D AS distance"
    )

    def match_line(line: DataFrame) -> DataFrame:
        return _match_levels(
            _assign_levels(line.withColumn("deadline", F.lit(1.0)), max_rows),
            _LEVEL_KEYS,
        )

    while True:
        common_line_pairs = match_line(
            expand_to_key_and_common_lines(
                _drop_matched_rows(free, within_key_pairs)
            ).filter("x IS NULL")
        )
        candidates = stage(
            union_all(
                [
                    within_key_pairs.withColumn("is_within", F.lit(True)),
                    common_line_pairs,
                ],
                pad=True,
            )
        )
        rows = join_on(
            free, _members(candidates, "distance AS got", "is_within"), ROW_KEYS, "left"
        ).fillna(1.0, ["got"])
        # A blocking pair on a line must involve a row that was excluded from that line.
        improvable_rows = with_nearest(rows.filter("x IS NOT NULL"), max_rows).filter(
            "nearest < got"
        )
        common_line = (
            expand_to_key_and_common_lines(rows)
            .filter("x IS NULL")
            .withColumn("asks", F.col("is_within"))
        )
        blocking = stage(
            find_blocking_pairs(
                common_line.unionByName(
                    improvable_rows.select(*rows.columns, F.lit(True).alias("asks"))
                )
            )
        )
        if not 0 < row_count(blocking) <= _REPAIR_THRESHOLD * prev_blocking_count:
            cutoffs = stage(
                blocking.groupBy("scope").agg(F.min("distance").alias("first"))
            )
            valid_pairs = join_on(candidates, cutoffs, ["scope"], "left").filter(
                "distance <= coalesce(first, 1)"
            )
            return valid_pairs.select("scope", *EDGE_COLUMNS)

        prev_blocking_count = row_count(blocking)
        rows_to_rematch = join_on(
            free, blocking.filter("x IS NOT NULL"), ROW_KEYS, "left_semi"
        )
        new_pairs = stage(_find_closer_pairs(match_line(rows_to_rematch), rows))
        reassigned_rows = _members(new_pairs).unionByName(
            blocking.filter("x IS NULL").select(*ROW_KEYS)
        )
        within_key_pairs = stage(
            _filter_unaffected_pairs(within_key_pairs, reassigned_rows).unionByName(
                new_pairs
            )
        )


def _find_closer_pairs(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    for id_col, predicate in (("id_a", "is_a"), ("id_b", "NOT is_a")):
        current_distances = rows.filter(predicate).selectExpr(
            "scope", f"id AS {id_col}", "got"
        )
        pairs = (
            join_on(pairs, current_distances, [id_col, "scope"])
            .filter("distance < got")
            .drop("got")
        )
    return pairs


def _filter_unaffected_pairs(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    for id_col, predicate in (("id_a", "is_a"), ("id_b", "NOT is_a")):
        pairs = join_on(
            pairs,
            rows.filter(predicate).selectExpr("scope", f"id AS {id_col}"),
            [id_col, "scope"],
            "left_anti",
        )
    return pairs


def _neighbours(levelled: DataFrame) -> DataFrame:
    """Pair each row with the next row in its level. The shorter `span` breaks distance ties."""
    next_row = RunningAggregate(
        "min", "struct(place, y, id)", backward=True, skip_own=True
    )
    pairs = add_running_aggregates(
        levelled, _LEVEL_KEYS, ["place"], next=next_row
    ).selectExpr(
        *levelled.columns,
        "if(is_a, id, next.id) AS id_a",
        "if(is_a, next.id, id) AS id_b",
        f"{gap_cost('x IS NOT NULL', 'y', 'next.y', 'scale')} AS distance",
        "next.place - place AS span",
    )
    return pairs.filter("distance < 1")


def _match_levels(levelled: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Match rows up to their `deadline` distance: mutual nearest neighbours first, then the remaining rows.

    The first step repeats while any `keys` group is large. Levels still too large for one task are left unfinished.
    """
    matches, remaining = reduce_iteratively(levelled, keys, _match_mutual_best)
    small_levels, _ = split_groups_by_size(
        remaining, _LEVEL_KEYS, TASK_MAX_ROWS.of(remaining)
    )
    return union_all([*matches, _sweep(small_levels, row_count(remaining))])


def _match_mutual_best(levelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    sort_key = "struct(distance, span, xxhash64(id_a, id_b) AS tie, id_a, id_b) AS pair"
    candidates = _members(
        _neighbours(levelled).filter("distance <= deadline"), sort_key
    )
    best_per_row = (
        candidates.groupBy(*ROW_KEYS)
        .agg(F.expr("min(pair) AS pair"))
        .select("scope", "pair.*")
    )
    matches = stage(
        best_per_row.groupBy("scope", *EDGE_COLUMNS)
        .count()
        .filter("count = 2")
        .drop("count")
    )
    return matches, _drop_matched_rows(levelled, matches)


def _select_next_batch(free: DataFrame, candidates: DataFrame) -> DataFrame:
    """Select the rows of the closest candidate pairs, with `deadline` as the distance to the nearest unselected partner."""
    ranked = add_row_numbers(
        candidates, ["scope"], ["distance", "span", "id_a", "id_b"], "turn"
    )
    batch_keys = _members(
        ranked.filter(f"turn < {max(PIECE_ROWS.of(free) // 2, 1)}")
    ).distinct()
    flagged = join_on(
        free, batch_keys.withColumn("chosen", F.lit(True)), ROW_KEYS, "left"
    )
    batch_rows = with_nearest(
        expand_to_key_and_common_lines(flagged),
        row_count(free),
        eligible="chosen IS NULL",
    ).filter("chosen")
    deadlines = batch_rows.groupBy(*ROW_KEYS).agg(F.expr("min(nearest) AS deadline"))
    return stage(join_on(free, deadlines, ROW_KEYS))


def _sweep(rows: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Match each level, or each scope if there is no `level` column, within a single task."""
    if "level" in rows.columns:
        task_input = with_line_columns(rows).withColumn(
            "problem", node_key("x", "level")
        )
    else:
        task_input = with_line_columns(rows).withColumn("place", F.lit(0))
    output_schema = f"id_b {rows.schema['id'].dataType.simpleString()}, distance double"
    result = apply_per_group(
        task_input, "problem", LINE_ORDER, _sweep_in_task, output_schema, max_rows
    )
    return result.filter("is_a AND distance < 1").selectExpr(
        "scope", "id AS id_a", "id_b", "distance"
    )


def _sweep_in_task(pack: GroupBatch) -> tuple:
    """Match adjacent rows in distance order, stopping each problem once an unmatched row's deadline is exceeded."""
    size = len(pack)
    problem = pack.codes("problem")[0]
    key_line = np.where(
        pack["keyed"], pack.codes("line")[0] * size + problem, -1 - np.arange(size)
    )
    y, is_a, position, scale, deadline = (
        pack[name].tolist() for name in ("y", "is_a", "place", "scale", "deadline")
    )
    heap = [
        (deadline[row], np.inf, row, row) for row in range(size) if deadline[row] < 1
    ]
    heapify(heap)
    prev_row, next_row = ([[-1] * (size + 1) for _ in range(2)] for _ in range(2))

    def link(same_key: int, left: int, right: int) -> None:
        next_row[same_key][left], prev_row[same_key][right] = right, left
        if min(left, right) >= 0 and is_a[left] != is_a[right]:
            gap = (y[right] - y[left]) / scale[left]
            heappush(
                heap,
                (
                    gap if same_key else (1 + gap) / 2,
                    position[right] - position[left],
                    left,
                    right,
                ),
            )

    for same_key, line in enumerate((problem, key_line)):
        order = np.argsort(line, kind="stable")
        adjacent = np.flatnonzero(np.diff(line[order]) == 0)
        for left, right in zip(order[adjacent].tolist(), order[adjacent + 1].tolist()):
            link(same_key, left, right)
    partner = [-1] * size
    distance = np.ones(size)
    stopped_problems = set()
    while heap:
        cost, _, left, right = heappop(heap)
        if (
            partner[left] >= 0
            or partner[right] >= 0
            or problem[left] in stopped_problems
        ):
            continue
        if left == right:
            stopped_problems.add(problem[left])
            continue
        partner[left], partner[right] = right, left
        for row in (left, right):
            distance[row] = cost
            for same_key in (0, 1):
                link(same_key, prev_row[same_key][row], next_row[same_key][row])
    return pack.take("id", np.array(partner)), distance
