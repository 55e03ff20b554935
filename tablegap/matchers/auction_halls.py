"""Partitioned bidding for auctions too large for one task. Items are hash-partitioned, with `hall` as the partition ID.

Each bidder is routed to the partition of its assigned or preferred item, along with its best net value in any other
partition. Prices only rise, so that value remains an upper bound and bids based on it stay valid. Bidding therefore
continues locally until the remaining bidders prefer another partition, and a new pass is needed only to reroute them.

The two sides alternate as `buyer` and `seller`. An *assignment* row holds a matched `src` and `dst` with their shares
of the gain, or an unmatched endpoint padded with nulls.
"""

import logging
import math
from collections import defaultdict
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegap.plans.groups import has_group_over
from tablegap.plans.joins import join_on
from tablegap.plans.limits import TASK_MAX_ROWS
from tablegap.plans.scans import top_k_per_key
from tablegap.plans.staging import (
    LoopState,
    row_count,
    stage,
    temporary_stages,
    union_all,
)
from tablegap.plans.tasks import GroupBatch, apply_per_group

_LOG = logging.getLogger(__name__)
_ASSIGNMENT_COLUMNS = ("buyer", "seller", "buyer_share", "seller_share")


def run_partitioned_bidding(
    links: DataFrame,
    assignments: DataFrame,
    buyer_column: str,
    seller_column: str,
    step: int,
) -> DataFrame:
    """Run bidding passes until every buyer is matched or has no profitable option, and return the assignments.

    Matched buyers participate only if their item is in the active set (`in_zone`). The set grows by one hop per pass
    and resets whenever the number of unmatched buyers halves, so the last few price wars get partitions to themselves.
    """
    column_mapping = dict(
        zip(
            (
                buyer_column,
                seller_column,
                f"{buyer_column}_share",
                f"{seller_column}_share",
            ),
            _ASSIGNMENT_COLUMNS,
        )
    )
    links = links.withColumnsRenamed(column_mapping)
    assignments = assignments.withColumnsRenamed(column_mapping)
    state = LoopState()
    num_unmatched_at_reset = math.inf
    while num_unmatched := assignments.filter("seller IS NULL").count():
        _LOG.info(
            "%(waiting)d bidders are waiting at a step of %(step)d.",
            {"waiting": num_unmatched, "step": step},
        )
        if num_unmatched <= num_unmatched_at_reset / 2:
            assignments = assignments.withColumn("in_zone", F.lit(False))
            num_unmatched_at_reset = num_unmatched
        with temporary_stages():
            assignments = state.save(_run_bidding_pass(links, assignments, step))
    return assignments.select(*_ASSIGNMENT_COLUMNS).toDF(*column_mapping)


def _run_bidding_pass(links: DataFrame, assignments: DataFrame, step: int) -> DataFrame:
    """Run one bidding pass, keeping outbid buyers for the next pass and dropping those with no profitable option."""
    current_bids = assignments.filter("seller IS NOT NULL").select(*_ASSIGNMENT_COLUMNS)
    bidders = assignments.filter("seller IS NULL OR in_zone").selectExpr(
        "buyer", "seller AS owned"
    )
    options = stage(
        join_on(
            links.join(bidders, "buyer"),
            current_bids.select("seller", "seller_share"),
            ["seller"],
            "left",
        )
        .selectExpr(
            "buyer",
            "seller",
            "gain",
            "gain - coalesce(seller_share, 0) AS value",
            "seller <=> owned AS owns",
        )
        .filter("value > 0 OR owns")
    )
    all_bids = union_all(
        [
            current_bids,
            _compute_winning_bids(options, step),
            options.selectExpr("seller", "true AS in_zone"),
        ],
        pad=True,
    )
    winners = (
        all_bids.groupBy("seller")
        .agg(
            F.expr("max(struct(seller_share, buyer, buyer_share)) AS bid"),
            F.expr("any(in_zone) AS in_zone"),
        )
        .select("seller", "bid.*", "in_zone")
        .filter("seller_share IS NOT NULL")
    )
    buyers = (
        current_bids.select("buyer").dropna().union(options.select("buyer")).distinct()
    )
    return union_all([winners, buyers.join(winners, "buyer", "left_anti")], pad=True)


def _compute_winning_bids(options: DataFrame, step: int) -> DataFrame:
    """Compute winning bids using as few partitions as the task row limit allows.

    Fall back to one bid per unmatched buyer if an item has too many bidders for any partition.
    """
    estimated_tasks = row_count(options) / TASK_MAX_ROWS.of(options)
    num_partitions = math.isqrt(int(estimated_tasks)) + 1
    while num_partitions <= 4 * estimated_tasks + 1:
        local_options = stage(
            _select_local_options(
                options.withColumn(
                    "hall", F.pmod(F.xxhash64("seller"), F.lit(num_partitions))
                )
            )
        )
        if not has_group_over(local_options, ["hall"], TASK_MAX_ROWS.of(options)):
            bids = apply_per_group(
                local_options,
                "hall",
                ["buyer", "seller"],
                partial(_bid_in_partition, step=step),
                "price long",
            )
            return (
                bids.filter("price > 0")
                .selectExpr("buyer", "seller", "gain - price", "price")
                .toDF(*_ASSIGNMENT_COLUMNS)
            )
        num_partitions *= 2
    best_options = _select_local_options(
        options.withColumn("hall", F.col("seller"))
    ).filter("NOT owns")
    profit_expr = f"greatest(elsewhere - {step}, 0)"
    return best_options.selectExpr(
        "buyer", "seller", profit_expr, f"gain - {profit_expr}"
    ).toDF(*_ASSIGNMENT_COLUMNS)


def _select_local_options(options: DataFrame) -> DataFrame:
    """Keep each buyer's options in its target partition, adding its best value in other partitions as `elsewhere`."""
    by_partition = options.groupBy("buyer", "hall").agg(
        F.expr("any(owns) AS owns"), F.max("value").alias("value")
    )
    order = [F.desc("owns"), F.desc("value"), F.xxhash64("buyer", "hall")]
    target_partitions = (
        top_k_per_key(by_partition, ["buyer"], order, 2)
        .groupBy("buyer")
        .agg(
            F.expr("min_by(hall, place) AS hall"),
            F.expr("max(if(place = 2, value, 0)) AS elsewhere"),
        )
    )
    return join_on(options, target_partitions, ["buyer", "hall"])


def _bid_in_partition(pack: GroupBatch, step: int) -> tuple[np.ndarray]:
    """Run bidding within one partition and return each option's final winning bid, or 0 if it has none."""
    (buyers, sellers), gains = (
        pack.codes("buyer", "seller").tolist(),
        pack["gain"].tolist(),
    )
    prices = dict(zip(sellers, (pack["gain"] - pack["value"]).tolist()))
    rows_by_buyer = defaultdict(list)
    for row, buyer in enumerate(buyers):
        rows_by_buyer[buyer].append(row)
    best_remote_value = dict(zip(buyers, pack["elsewhere"].tolist()))
    winning_bids = np.zeros(len(pack), np.int64)
    matched_rows = {sellers[row]: row for row in np.flatnonzero(pack["owns"]).tolist()}
    queue = sorted(
        rows_by_buyer.keys() - {buyers[row] for row in matched_rows.values()}
    )
    for buyer in queue:
        best, second_best = 0, best_remote_value[buyer]
        for row in rows_by_buyer[buyer]:
            if (value := gains[row] - prices[sellers[row]]) > best:
                best, value, best_row = value, best, row
            second_best = max(second_best, value)
        if best > 0 and best >= best_remote_value[buyer] - step // 2:
            if (outbid_row := matched_rows.get(sellers[best_row])) is not None:
                winning_bids[outbid_row] = 0
                queue.append(buyers[outbid_row])
            winning_bids[best_row] = prices[sellers[best_row]] = gains[best_row] - max(
                second_best - step, 0
            )
            matched_rows[sellers[best_row]] = best_row
    return (winning_bids,)
