"""Find pairs that greedy matching can accept without following the global distance order.

A pair is *uncontested* if neither row has a closer unmatched partner on its key line or on the common line.
This can be checked locally, so both lines are partitioned into ranges of bounded size and processed in parallel.
"""

from heapq import heappop, heappush

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegap.functions.distances import gap_cost
from tablegap.functions.keys import node_key
from tablegap.operators.numeric_scale import expand_to_key_and_common_lines
from tablegap.plans.limits import PIECE_ROWS
from tablegap.plans.scans import RunningAggregate, add_running_aggregates
from tablegap.plans.staging import row_count
from tablegap.plans.tasks import GroupBatch, apply_per_group

ROW_KEYS = ["id", "is_a", "scope"]
LINE_ORDER = ["y", "is_a", "id"]
LINE_KEYS = ["x", "scope"]


def with_nearest(rows: DataFrame, max_rows: int, eligible: str = "true") -> DataFrame:
    """Add each row's rank on its line (`place`) and the distance to that line's `nearest` eligible opposite-side row.

    `before_a`, `before_b`, `after_a` and `after_b` are the measures of each side's closest eligible rows.
    """
    aggregates = {
        f"{direction}_{side}": RunningAggregate(
            agg_func,
            f"if({eligible} AND {predicate}, y, NULL)",
            direction == "after",
            skip_own=True,
        )
        for direction, agg_func in (("before", "max"), ("after", "min"))
        for side, predicate in (("a", "is_a"), ("b", "NOT is_a"))
    }
    cost_before, cost_after = (
        gap_cost(
            "x IS NOT NULL", "y", f"if(is_a, {direction}_b, {direction}_a)", "scale"
        )
        for direction in ("before", "after")
    )
    scanned = add_running_aggregates(
        rows,
        LINE_KEYS,
        LINE_ORDER,
        max_rows,
        place=RunningAggregate("sum", "1"),
        **aggregates,
    )
    return scanned.withColumn("nearest", F.expr(f"least({cost_before}, {cost_after})"))


def find_uncontested_pairs(unmatched: DataFrame) -> DataFrame:
    """Return disjoint greedy matches among the staged `unmatched` rows as `scope`, `id_a`, `id_b` and `distance`."""
    max_rows = row_count(unmatched)
    row_window = Window.partitionBy(*ROW_KEYS)
    lines = with_nearest(
        expand_to_key_and_common_lines(unmatched), max_rows
    ).withColumns(
        {
            "on_own": F.expr("min(if(x IS NULL, 1D, nearest))").over(row_window),
            "on_common": F.expr("min(if(x IS NULL, nearest, 1D))").over(row_window),
            "range": node_key("x", f"place div {PIECE_ROWS.of(unmatched)}"),
        }
    )
    candidates = lines.filter("nearest < 1").selectExpr(
        *ROW_KEYS,
        "range",
        "y",
        "scale",
        "x IS NOT NULL AS keyed",
        "if(x IS NULL, on_own, on_common) AS elsewhere",
        "coalesce(if(is_a, before_a, before_b), double('-inf')) AS behind",
        "coalesce(if(is_a, after_a, after_b), double('inf')) AS ahead",
    )
    output_schema = (
        f"id_b {unmatched.schema['id'].dataType.simpleString()}, distance double"
    )
    paired = apply_per_group(
        candidates, "range", LINE_ORDER, _pair_in_ranges, output_schema, 2 * max_rows
    )
    return paired.filter("is_a AND distance < 1").selectExpr(
        "scope", "id AS id_a", "id_b", "distance"
    )


class _DoublyLinkedList:
    """Track each row's neighbours within its group as rows are removed. -1 means no neighbour."""

    def __init__(self, groups: np.ndarray):
        order = np.argsort(groups, kind="stable")
        adjacent = np.flatnonzero(np.diff(groups[order]) == 0)
        before, after = np.full((2, len(groups) + 1), -1)
        before[order[adjacent + 1]], after[order[adjacent]] = (
            order[adjacent],
            order[adjacent + 1],
        )
        self.before = before.tolist()
        self.after = after.tolist()

    def remove(self, row: int) -> tuple[int, int]:
        """Unlink the row and return the two rows that become adjacent."""
        left, right = self.before[row], self.after[row]
        self.after[left], self.before[right] = right, left
        return left, right


def _pair_in_ranges(pack: GroupBatch) -> tuple:
    """Match uncontested neighbours, smallest gap first. Each match may leave nearby pairs uncontested.

    `behind` and `ahead` hold the measures of the nearest unmatched same-side rows, which may be outside the range.
    """
    range_ids = pack.codes("range")[0]
    y, is_a, keyed, scale, other_line_cost = (
        pack[name].tolist() for name in ("y", "is_a", "keyed", "scale", "elsewhere")
    )
    prev_y, next_y = ([*pack[name].tolist(), None] for name in ("behind", "ahead"))
    line_links = _DoublyLinkedList(range_ids)
    side_links = _DoublyLinkedList(2 * range_ids + pack["is_a"])
    heap = []

    def push_candidate(left: int, right: int) -> None:
        if min(left, right) >= 0 and is_a[left] != is_a[right]:
            heappush(heap, (y[right] - y[left], left, right))

    for row in range(len(pack)):
        push_candidate(row, line_links.after[row])
    partner = [-1] * len(pack)
    distance = np.ones(len(pack))
    while heap:
        gap, left, right = heappop(heap)
        if (
            partner[left] >= 0
            or partner[right] >= 0
            or gap > min(y[left] - prev_y[right], next_y[left] - y[right])
        ):
            continue
        cost = gap / scale[left] if keyed[left] else (1 + gap / scale[left]) / 2
        competing_cost = min(other_line_cost[left], other_line_cost[right])
        # Break ties in favour of the key line so that no row is matched on both lines.
        if cost < competing_cost or cost == competing_cost and keyed[left]:
            partner[left], partner[right], distance[left], distance[right] = (
                right,
                left,
                cost,
                cost,
            )
            for row in (left, right):
                prev_row, next_row = side_links.remove(row)
                next_y[prev_row], prev_y[next_row] = next_y[row], prev_y[row]
            line_links.remove(left)
            push_candidate(*line_links.remove(right))
    return pack.take("id", np.array(partner)), distance
