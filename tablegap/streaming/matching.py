"""Incremental greedy matching over a stream of edges."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegap.graph.components import node_components
from tablegap.graph.links import ENDPOINT_COLUMNS, with_node_attributes
from tablegap.matchers.edge_table import (
    EDGE_COLUMNS,
    to_graph_links,
    clean_edges,
    residual_edges,
)
from tablegap.matchers.greedy import greedy_matching
from tablegap.plans.joins import join_on
from tablegap.plans.staging import row_count, collect_scalar, stage, union_all
from tablegap.sources.stored_table import StoredTable

_SCHEMA = "id_a bigint, id_b bigint, distance double"

# The matching is repaired locally for up to _LOCAL_STEPS iterations, after which the affected connected components
# are rematched. If blocking edges exceed _LOCAL_SHARE of the number of matched pairs, the whole graph is rematched.
_LOCAL_SHARE = 0.05
_LOCAL_STEPS = 6


class GreedyTracker:
    """Maintains a greedy matching over batches of edges. `matching` holds every `id_a`, with nulls if unmatched."""

    def __init__(self, spark: SparkSession, folder: str):
        self._edges = StoredTable(spark, f"{folder}/edges", _SCHEMA, ["id_a", "id_b"])
        self._components = StoredTable(
            spark, f"{folder}/components", "node binary, component binary", ["node"]
        )
        self.matching = StoredTable(spark, f"{folder}/matching", _SCHEMA, ["id_a"])

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_edges = self._edges.read(before=batch_id).join(
            batch_df, ["id_a", "id_b"], "left_semi"
        )
        new_edges = stage(
            clean_edges(existing_edges.unionByName(batch_df.select(*EDGE_COLUMNS)))
        )
        self._edges.upsert(new_edges, batch_id)
        previous = self.matching.read(before=batch_id)
        edges = self._edges.read(before=batch_id + 1)
        pairs = self._repaired(
            previous.filter("id_b IS NOT NULL"), new_edges, edges, batch_id
        )
        ids = previous.select("id_a").union(new_edges.select("id_a")).distinct()
        self.matching.upsert(
            join_on(
                ids.join(pairs, "id_a", "left"), previous, EDGE_COLUMNS, "left_anti"
            ),
            batch_id,
        )

    def _repaired(
        self, pairs: DataFrame, new_edges: DataFrame, edges: DataFrame, batch_id: int
    ) -> DataFrame:
        """Repair `pairs`, the greedy matching before `new_edges` were added, so it is greedy for all `edges`."""
        pairs, candidate_edges = stage(pairs), new_edges
        for iteration in count():
            blocking_edges = stage(_find_blocking_edges(candidate_edges, pairs))
            if not row_count(blocking_edges):
                return pairs
            if row_count(blocking_edges) > _LOCAL_SHARE * row_count(pairs):
                stable_pairs = pairs.filter(
                    F.col("distance") <= collect_scalar(blocking_edges, "min(distance)")
                )
                return stable_pairs.unionByName(
                    greedy_matching(residual_edges(edges, stable_pairs))
                )
            if iteration == _LOCAL_STEPS:
                return _rematch_affected_components(
                    pairs, blocking_edges, edges, self._indexed(edges, batch_id)
                )
            new_pairs = stage(greedy_matching(blocking_edges))
            displaced_pairs = stage(_get_incident_edges(pairs, new_pairs))
            pairs = stage(residual_edges(pairs, new_pairs).unionByName(new_pairs))
            # New blocking edges can only appear at nodes that lost their match.
            candidate_edges = blocking_edges.unionByName(
                _get_incident_edges(edges, displaced_pairs)
            ).distinct()

    def _indexed(self, edges: DataFrame, batch_id: int) -> DataFrame:
        """Update and return the stored `component` of each `node`, processing only cross-component edges."""
        existing = self._components.read(before=batch_id)
        endpoints = [
            f"coalesce({endpoint}_component, {endpoint}) AS {endpoint}"
            for endpoint in ENDPOINT_COLUMNS
        ]
        cross_links = (
            with_node_attributes(_edges_to_links(edges), existing, "component")
            .selectExpr("scope", *endpoints)
            .filter("src != dst")
        )
        merged = stage(node_components(cross_links.distinct()))
        mapping = merged.filter("node != component").selectExpr(
            "node AS old", "component"
        )
        members = join_on(
            existing.filter("node != component").selectExpr("node", "component AS old"),
            mapping,
            ["old"],
        )
        self._components.upsert(merged.unionByName(members.drop("old")), batch_id)
        return self._components.read(before=batch_id + 1)


def _edges_to_links(edges: DataFrame) -> DataFrame:
    return to_graph_links(edges.withColumn("scope", F.lit(True)))


def _rematch_affected_components(
    pairs: DataFrame, blocking_edges: DataFrame, edges: DataFrame, components: DataFrame
) -> DataFrame:
    """Rematch each component that has a blocking edge, keeping pairs up to its minimum blocking distance."""

    def with_component(df: DataFrame) -> DataFrame:
        return join_on(
            _edges_to_links(df), components.withColumnRenamed("node", "src"), ["src"]
        )

    affected = stage(
        with_component(blocking_edges)
        .groupBy("component")
        .agg(F.min("distance").alias("sound_to"))
    )
    stable_pairs = join_on(
        with_component(pairs), affected, ["component"], "left"
    ).filter("distance <= coalesce(sound_to, 1)")
    stable_pairs = stage(stable_pairs.select(*EDGE_COLUMNS))
    affected_edges = join_on(
        with_component(edges), affected, ["component"], "left_semi"
    )
    return stable_pairs.unionByName(
        greedy_matching(
            residual_edges(affected_edges.select(*EDGE_COLUMNS), stable_pairs)
        )
    )


def _get_incident_edges(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    return union_all(
        join_on(edges, pairs, [id_col], "left_semi") for id_col in ("id_a", "id_b")
    )


def _find_blocking_edges(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    for id_col in ("id_a", "id_b"):
        match_distances = pairs.selectExpr(id_col, "distance AS held")
        edges = (
            join_on(edges, match_distances, [id_col], "left")
            .filter("distance < coalesce(held, 1)")
            .drop("held")
        )
    return edges
