"""Best-fit packing by minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Pieces of equal length are interchangeable, so bins are planned from the length histogram, which has at most `capacity`
entries regardless of corpus size. The executors then number the pieces of each length and assign them to bins.
"""

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.llm.rows import add_cumulative_offsets, stage_with_broadcast_hint
from tablegap.plans.staging import stage

_PLACEMENT_COLUMNS = (
    "length",
    "first_piece",
    "pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
)

# For each plan tried, the fraction of capacity by which a bin may fall short of the best fill to use longer pieces.
_SLACK_FRACTIONS = (0, 1 / 512, 1 / 256, 1 / 128, 1 / 64, 1 / 16)
# Stop searching once a plan is within this ratio of the lower bound.
_NEAR_OPTIMAL_RATIO = 1.0001

Plan = list[tuple[dict[int, int], int]]


def find_fullest_bin(
    available: Mapping[int, int], capacity: int, slack: int = 0
) -> dict[int, int]:
    """Return the piece counts by length that best fill `capacity`, preferring longer pieces within `slack` of the best.

    Solves subset sum with bitsets: bit s is set if some of the pieces considered so far add up to s.
    """
    lengths = sorted(length for length in available if length <= capacity)
    mask = (2 << capacity) - 1
    reachable = [1]
    for length in lengths:
        sums = reachable[-1]
        pieces_left = min(available[length], capacity // length)
        chunk_size = 1
        while pieces_left:
            chunk_size = min(chunk_size, pieces_left)
            sums |= (sums << chunk_size * length) & mask
            pieces_left = pieces_left - chunk_size
            chunk_size = 2 * chunk_size
        reachable.append(sums)

    selected = {}
    remaining = reachable.pop().bit_length() - 1
    while remaining and lengths:
        length, shorter_sums = lengths.pop(), reachable.pop()
        count = min(available[length], remaining // length)
        while count and not (shorter_sums << slack >> remaining - count * length) & (
            (2 << slack) - 1
        ):
            count -= 1
        if count:
            selected[length], remaining = count, remaining - count * length
    return selected


def pack_bins_greedily(
    histogram: Mapping[int, int], capacity: int, slack: int = 0
) -> Plan:
    """Repeatedly pack the fullest bin containing the longest remaining piece. Returns (combination, bin count) pairs."""
    available = {length: count for length, count in histogram.items() if count}
    plan = []
    while available:
        longest = max(available)
        combination = find_fullest_bin(
            available | {longest: available[longest] - 1}, capacity - longest, slack
        )
        combination[longest] = combination.get(longest, 0) + 1
        num_bins = min(
            available[length] // count for length, count in combination.items()
        )
        for length, count in combination.items():
            available[length] -= num_bins * count
            if not available[length]:
                del available[length]
        plan.append((combination, num_bins))
    return plan


def count_bins(plan: Plan) -> int:
    return sum(num_bins for _, num_bins in plan)


def plan_bins(histogram: Mapping[int, int], capacity: int) -> Plan:
    """Return the plan with the fewest bins among those tried.

    When short pieces are scarce, using them to fill early bins exactly leaves the last bins underfilled. So if the
    zero-slack plan is not close to the lower bound, packing is retried with increasing slack.
    """
    target_bins = math.ceil(
        _NEAR_OPTIMAL_RATIO
        * sum(length * count for length, count in histogram.items())
        / capacity
    )
    plans = []
    for slack in sorted({int(fraction * capacity) for fraction in _SLACK_FRACTIONS}):
        plans.append(pack_bins_greedily(histogram, capacity, slack))
        if count_bins(plans[-1]) <= target_bins:
            break
    return min(plans, key=count_bins)


def _build_placement_table(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a lookup table that maps ranges of equal-length pieces to ranges of sequences and their offsets."""
    placements = []
    placed_counts = dict.fromkeys(histogram, 0)
    sequence = 0
    for combination, num_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, count in combination.items():
            placements.append(
                dict(
                    zip(
                        _PLACEMENT_COLUMNS,
                        (
                            length,
                            placed_counts[length],
                            num_bins * count,
                            count,
                            sequence,
                            offset,
                        ),
                    )
                )
            )
            placed_counts[length] += num_bins * count
            offset += count * length
        sequence += num_bins
    return pa.Table.from_pylist(
        placements, pa.schema([(name, pa.int64()) for name in _PLACEMENT_COLUMNS])
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, key_cols: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add `sequence_id` (consecutive from 0) and `offset` to pieces whose `length` is between 1 and `capacity`.

    Equal-length pieces are ordered by a hash of `key_cols`, so results are reproducible. Duplicate rows are placed
    separately, and ids may be null. Other columns are preserved, but an existing `sequence_id` or `offset` is
    overwritten. Empty input gives empty output, and a null or out-of-range length raises ValueError.
    """
    staged = stage(
        pieces.select(
            F.monotonically_increasing_id().alias("number"),
            F.col("length").cast("long").alias("length"),
            F.xxhash64(*key_cols).alias("draw"),
            F.struct("*").alias("row"),
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(staged.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")

    # Each combination at least halves the remaining count of one length, so the plan's size depends only on capacity.
    placement_ranges = F.broadcast(
        pieces.sparkSession.createDataFrame(_build_placement_table(histogram, capacity))
    )
    assignments = (
        add_cumulative_offsets(staged, "length", "1", F.col("draw"), ["number"])
        .join(placement_ranges, "length")
        .filter("before >= first_piece AND before < first_piece + pieces")
        .selectExpr(
            "number",
            "first_sequence + (before - first_piece) div per_sequence AS sequence_id",
            "first_offset + (before - first_piece) % per_sequence * length AS offset",
        )
    )
    output_row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        staged.join(stage_with_broadcast_hint(assignments), "number")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return one row per sequence: `n_tokens`, its pieces' `doc_ids`, `pieces` and `lengths`, and the concatenated `ids`."""
    part = F.struct("offset", F.col(id_col).alias("id"), "piece", "length", "ids")
    return (
        packed_pieces.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(part)).alias("parts"),
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "parts.id AS doc_ids",
            "parts.piece AS pieces",
            "parts.length AS lengths",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )
