"""Lexicographic tie-breaking for large label sets: each label, in ascending order, gets its smallest feasible match.

A distributed step fixes the pairs that are in every optimal matching and drops those that are in none, leaving only
tied pairs. Any matching of these is optimal if it leaves only *optional* (zero-price) labels unmatched. Unmatched
labels are later paired in ascending order with zero overlap. Only interdependent ties are resolved sequentially.
"""

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.functions.keys import node_key
from tablegap.graph.components import node_components
from tablegap.graph.links import (
    ENDPOINT_COLUMNS,
    explode_endpoints,
    node_values,
    with_node_attributes,
)
from tablegap.matchers.optimal import split_forced_and_tied
from tablegap.plans.groups import has_group_over
from tablegap.plans.joins import join_on
from tablegap.plans.limits import PIECE_ROWS, MAX_TIED_PAIRS
from tablegap.plans.scans import RunningAggregate, add_running_aggregates
from tablegap.plans.staging import row_count, stage, union_all
from tablegap.plans.tasks import GroupBatch, apply_per_group


def find_lexicographic_pairs(edges_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the overlapping pairs of the lexicographically smallest optimal matching.

    Each edge's `id_a` and `id_b` must be a struct wrapping the corresponding label.
    """
    forced_df, tied_df = map(stage, split_forced_and_tied(edges_df))
    if not row_count(tied_df):
        return forced_df
    tied_df = _decompose_ties(tied_df)
    if has_group_over(tied_df, ["problem"], MAX_TIED_PAIRS.of(tied_df)):
        raise ValueError(
            f"Too many pairs of labels tie. Ask for any best pairing, or raise {MAX_TIED_PAIRS.setting}."
        )

    unmatched_df = union_all(
        join_on(
            labels_df.filter(f"is_{endpoint}").selectExpr(
                "scope", "y", f"struct(y AS label_{endpoint}) AS id_{side}"
            ),
            forced_df.select("scope", f"id_{side}"),
            [f"id_{side}", "scope"],
            "left_anti",
        ).select(
            "scope",
            F.lit(side).alias("side"),
            "y",
            node_key(f"'{side}'", f"id_{side}").alias("node"),
        )
        for endpoint, side in (("from", "a"), ("to", "b"))
    )
    # Idle labels have no overlapping pair in any optimum. They only affect pairing order, so the task just needs counts.
    flagged_df = unmatched_df.join(
        explode_endpoints(tied_df, "true AS is_tied").distinct(), "node", "left"
    )
    running_counts = {
        "rank": RunningAggregate("sum", "1"),
        "idle_before": RunningAggregate("sum", "int(is_tied IS NULL)"),
    }
    ranked_df = add_running_aggregates(
        flagged_df.withColumn("is_null", F.isnull("y")),
        ["scope", "side"],
        ["is_null", "y"],
        **running_counts,
    )
    enriched_df = with_node_attributes(
        tied_df, stage(ranked_df.filter("is_tied")), *running_counts
    )
    resolved_df = apply_per_group(
        enriched_df,
        "problem",
        ["src_rank", "dst_rank"],
        _break_ties_in_task,
        "chosen boolean",
        row_count(tied_df),
    )
    return forced_df.unionByName(
        resolved_df.filter("chosen").select(*forced_df.columns)
    )


def _decompose_ties(tied_df: DataFrame) -> DataFrame:
    """Assign each tied pair to an independent subproblem (`problem`) and stage the result.

    A connected component that cannot leave any label unmatched forms its own block, as in the Dulmage-Mendelsohn
    decomposition. The other components of a scope compete for the unmatched labels, so they are solved together.
    """
    if not has_group_over(
        tied_df, ["scope"], min(PIECE_ROWS.of(tied_df), MAX_TIED_PAIRS.of(tied_df))
    ):
        return stage(tied_df.withColumn("problem", node_key()))
    labels_df = explode_endpoints(
        tied_df,
        "flow",
        is_source=("true", "false"),
        is_spare=("src_door != 0", "dst_door != 0"),
    )
    components_df = stage(node_components(tied_df))
    optional_on_both_sides = (
        "any(is_spare AND is_source) AND any(is_spare AND NOT is_source)"
    )
    blocks_df = (
        labels_df.groupBy("node", "is_source", "is_spare")
        .agg(F.expr("sum(flow) > 0 AS is_paired"))
        .join(components_df, "node")
        .groupBy("component")
        .agg(
            F.expr(
                f"if(every(is_paired) AND NOT ({optional_on_both_sides}), component, NULL) AS block"
            )
        )
    )
    assigned_df = join_on(
        join_on(tied_df, components_df.withColumnRenamed("node", "src"), ["src"]),
        blocks_df,
        ["component"],
    )
    return stage(
        assigned_df.select(
            *tied_df.columns, F.coalesce("block", node_key()).alias("problem")
        )
    )


class _MatchingState:
    """A matching over the remaining labels that covers every label not marked optional (`spare`)."""

    def __init__(
        self,
        edges: list[list[int]],
        matched_mask: list[bool],
        optional_mask: list[bool],
    ):
        self.spare, self.gone = optional_mask, set()
        self._neighbours = defaultdict(list)
        self._mate = {}
        for (source, target), is_matched in zip(edges, matched_mask):
            self._neighbours[source].append(target)
            self._neighbours[target].append(source)
            if is_matched:
                self._mate |= {source: target, target: source}

    def withdraw(self, *labels: int) -> bool:
        """Remove `labels` if all other required labels can stay matched, and return whether they were removed."""
        self.gone.update(labels)
        former_mates = [
            self._mate.pop(label) for label in labels if label in self._mate
        ]
        for label in former_mates:
            self._mate.pop(label, None)
        if all(map(self._cover, former_mates)):
            return True
        self.gone.difference_update(labels)
        for label in (*former_mates, *labels):
            self._cover(label)
        return False

    def can_spare(self, label: int) -> bool:
        if not self.spare[label] or label in self.gone or not self.withdraw(label):
            return False
        self.gone.remove(label)
        return True

    def _cover(self, start: int) -> bool:
        """Try to match `start`, if required, via an alternating path to an unmatched or optional label."""
        if self.spare[start] or start in self.gone or start in self._mate:
            return True
        parents, queue = {start: (None, None)}, [start]
        for label in queue:
            for neighbour in self._neighbours[label]:
                mate = self._mate.get(neighbour)
                if neighbour in self.gone or mate in parents:
                    continue
                if mate is None or self.spare[mate]:
                    self._mate.pop(mate, None)
                    while label is not None:
                        self._mate |= {label: neighbour, neighbour: label}
                        label, neighbour = parents[label]
                    return True
                parents[mate] = label, neighbour
                queue.append(mate)
        return False


class _ZeroOverlapTargets:
    """An ascending queue of targets available for zero-overlap pairs: idle labels and removable tied labels."""

    def __init__(
        self, matching: _MatchingState, targets: list[int], idle_before: list[int]
    ):
        self._pairing = matching
        self._idle_before = idle_before
        self._waiting, self._idle_taken = targets[::-1], 0
        self._place = {target: index for index, target in enumerate(targets)}

    def _next_tied(self) -> int | None:
        # A target that is not removable now never will be, so drop it from the queue permanently.
        while self._waiting and not self._pairing.can_spare(self._waiting[-1]):
            self._waiting.pop()
        return self._waiting[-1] if self._waiting else None

    def has_one_before(self, target: int) -> bool:
        next_tied = self._next_tied()
        has_earlier_tied = (
            next_tied is not None and self._place[next_tied] < self._place[target]
        )
        return has_earlier_tied or self._idle_before[target] > self._idle_taken

    def take(self, count: int) -> None:
        while count and (next_tied := self._next_tied()) is not None:
            idle_count = min(count, self._idle_before[next_tied] - self._idle_taken)
            self._idle_taken, count = self._idle_taken + idle_count, count - idle_count
            if count:
                count -= self._pairing.withdraw(next_tied)
        self._idle_taken += count


def _break_ties_in_task(pack: GroupBatch) -> tuple[np.ndarray]:
    endpoints = pack.codes(*ENDPOINT_COLUMNS)
    is_chosen = np.zeros(len(pack), bool)
    optional_mask, rank, idle_before = (
        node_values(pack, endpoints, attribute).tolist()
        for attribute in ("door", "rank", "idle_before")
    )
    edges = endpoints.T.tolist()
    matching = _MatchingState(edges, (pack["flow"] > 0).tolist(), optional_mask)
    for rows in np.split(
        np.arange(len(pack)), np.flatnonzero(np.diff(pack.codes("problem")[0])) + 1
    ):
        fallback_targets = _ZeroOverlapTargets(
            matching,
            sorted(set(endpoints[1, rows].tolist()), key=rank.__getitem__),
            idle_before,
        )
        adjacency, idle_processed = defaultdict(dict), 0
        for row in rows.tolist():
            adjacency[edges[row][0]][edges[row][1]] = row
        for source, row_by_target in adjacency.items():
            fallback_targets.take(idle_before[source] - idle_processed)
            idle_processed, is_removable = idle_before[source], matching.can_spare(
                source
            )
            candidates = (
                t
                for t in row_by_target
                if t not in matching.gone
                and not (is_removable and fallback_targets.has_one_before(t))
            )
            target = next(
                (target for target in candidates if matching.withdraw(source, target)),
                None,
            )
            if target is None:
                fallback_targets.take(matching.withdraw(source))
            else:
                is_chosen[row_by_target[target]] = True
    return (is_chosen,)
