"""Bounds on the gain each edge's endpoints can get from other edges, computed from a neighbourhood of a few hops.

An edge whose gain is below the sum of the lower bounds (`least_a` + `least_b`) is in no optimal matching. One above
the sum of the upper bounds (`most_a` + `most_b`) is in every optimal matching (Sanghavi, Malioutov and Willsky 2011).

Updates alternate between the two sides. All computations in one phase share a single edge shuffle (see `parcels`).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegap.plans.joins import join_on
from tablegap.plans.limits import SLICE_ROWS
from tablegap.plans.scans import top_k_per_key
from tablegap.plans.staging import row_count, stage

OPPOSITE_SIDE = {"a": "b", "b": "a"}

# Hash buckets per `SLICE_ROWS` edges, used to detect IDs whose degree exceeds that limit.
_BUCKETS = 64


class Neighbourhoods:
    """Skew-aware comparisons among the edges of each ID, for staged `edges` or any subset of them.

    A *hub* is an ID with too many edges for one task. Only its top two edges are aggregated in one partition.
    """

    def __init__(self, edges: DataFrame):
        self._hubs, max_degree = {}, SLICE_ROWS.of(edges)
        for side in OPPOSITE_SIDE if row_count(edges) > max_degree else ():
            # Compute per-ID degrees only in buckets large enough to contain a hub.
            node_keys = [f"id_{side}", "scope"]
            bucketed = edges.withColumn(
                "bucket",
                F.pmod(
                    F.xxhash64(*node_keys), _BUCKETS * row_count(edges) // max_degree
                ),
            )
            skewed_buckets = stage(
                bucketed.groupBy("bucket").count().filter(f"count > {max_degree}")
            )
            if row_count(skewed_buckets):
                degrees = (
                    join_on(bucketed, skewed_buckets, ["bucket"], "left_semi")
                    .groupBy(*node_keys)
                    .count()
                )
                if row_count(hubs := stage(degrees.filter(f"count > {max_degree}"))):
                    self._hubs[side] = hubs

    def mark_hubs(self, edges: DataFrame) -> DataFrame:
        """Add the boolean columns `is_hub_a` and `is_hub_b`."""
        for side in OPPOSITE_SIDE:
            if side in self._hubs:
                joined = join_on(
                    edges, self._hubs[side], [f"id_{side}", "scope"], "left"
                )
                edges = joined.withColumn(f"is_hub_{side}", F.isnotnull("count")).drop(
                    "count"
                )
            else:
                edges = edges.withColumn(f"is_hub_{side}", F.lit(False))
        return edges

    def best_of_others(
        self, edges: DataFrame, side: str, **expressions: str
    ) -> DataFrame:
        """Set each named column to the maximum of its SQL expression over other edges with the same ID on `side`.

        The result is 0 if that maximum is negative or there are no other edges.
        """
        node_keys = [f"id_{side}", "scope"]
        hubs = self._hubs.get(side)
        output_columns = dict.fromkeys([*edges.columns, *expressions])
        window, enriched = Window.partitionBy(*node_keys), edges
        if hubs is not None:
            edges = stage(edges)
            hub_top_two = hubs
            for name, expr in expressions.items():
                hub_top_two = join_on(
                    hub_top_two,
                    _aggregate_top_two(
                        join_on(edges, hubs, node_keys, "left_semi"),
                        node_keys,
                        expr,
                        name,
                    ),
                    node_keys,
                )
            salt = F.expr(f"if(count IS NULL, NULL, id_{OPPOSITE_SIDE[side]})")
            enriched = join_on(edges, stage(hub_top_two), node_keys, "left").withColumn(
                "_stripe", salt
            )
            window = Window.partitionBy(*node_keys, "_stripe")
        enriched = enriched.withColumns(
            {f"_own_{name}": F.expr(expr) for name, expr in expressions.items()}
        )
        enriched = enriched.withColumns(
            {
                f"_best_{name}": F.max(f"_own_{name}").over(window)
                for name in expressions
            }
        )
        best_alternatives = {}
        for name in expressions:
            value = F.col(f"_own_{name}")
            best = F.col(f"_best_{name}")
            is_unique_max = (value == best) & (
                F.count_if(value == best).over(window) == 1
            )
            candidates = [
                F.when(
                    is_unique_max, F.max(F.when(value < best, value)).over(window)
                ).otherwise(best)
            ]
            if hubs is not None:
                candidates.append(
                    F.expr(
                        f"if(_own_{name} = _first_{name}, _second_{name}, _first_{name})"
                    )
                )
            best_alternatives[name] = F.greatest(*candidates, F.lit(0))
        return enriched.withColumns(best_alternatives).select(*output_columns)


def _aggregate_top_two(
    edges: DataFrame, node_keys: list[str], expr: str, name: str
) -> DataFrame:
    top_two = top_k_per_key(
        edges.selectExpr(*node_keys, f"{expr} AS net"), node_keys, [F.desc("net")], 2
    )
    return top_two.groupBy(*node_keys).agg(
        F.expr(f"max(net) AS _first_{name}"),
        F.expr(f"max(if(place = 2, net, 0)) AS _second_{name}"),
    )
