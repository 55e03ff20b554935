"""Near-duplicate detection using a multi-index Hamming join of MinHash signatures, verified on full shingle sets.

Only the groups are needed, so the full list of pairs is never materialized:

1. Documents with identical shingle sets collapse into one *node*, and nodes that share an index key form a *bucket*.
2. Each node is compared with its most frequent bucket leader, and with the other nodes assigned to that leader. This
   merges most of a large group of near duplicates at linear cost.
3. Nodes that repeatedly collide with many other groups, such as pages generated from one template, are *hot*. They are
   partitioned into large *blocks* (the `ward` column), and a node is sent once to each block that it shares a bucket
   with, regardless of how many buckets they share.
4. Buckets that still contain several groups are searched exhaustively, in tiles, skipping pairs within a group and
   pairs of hot nodes. Both hot nodes and large buckets are first pruned of nodes with too much unique text to match
   any other, such as those that only share a passage.
5. Texts are compared in *comparison batches* of bounded size (the `meeting` column), which emit just enough edges to
   connect similar nodes.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablegap.graph.components import node_components
from tablegap.llm.batches import (
    array_from_buffers,
    slice_batches,
    array_to_buffers,
    run_bounds,
    rebatch_by_group,
)
from tablegap.llm.minhash import (
    SYMBOL_DTYPE,
    HammingIndex,
    OverlapIndex,
    shared_counts,
    shingle_sets,
)
from tablegap.llm.rows import (
    stage_with_broadcast_hint,
    configure_arrow_batch_size,
    row_key,
    select_rows_by_key,
    sanitize_text,
)
from tablegap.plans.joins import join_on
from tablegap.plans.limits import ConfigurableLimit
from tablegap.plans.staging import row_count, stage

# Number of nodes per side of a tile when splitting a large bucket.
MAX_TILE_NODES = ConfigurableLimit("spark.tablegap.tileNodes", 1_000)

# Approximate limit on the probe-side shingles in one comparison batch.
MAX_BATCH_SHINGLES = ConfigurableLimit("spark.tablegap.meetingShingles", 100_000)

# Approximate limit on the shingles in one block. Each of its comparison batches adds as many on the probe side.
MAX_BLOCK_SHINGLES = ConfigurableLimit("spark.tablegap.wardShingles", 2_000_000)

# A bucket with more groups than this is hot. A node is hot if at least one in `_KEYS_PER_HOT_KEY` of its keys is hot.
HOT_BUCKET_GROUPS = ConfigurableLimit("spark.tablegap.busyGroups", 32)
_KEYS_PER_HOT_KEY = 12

# Fixed overhead added to a node's shingle count, so that batches of short texts stay bounded too.
_NODE_WEIGHT = 200
_NODES_PER_BRIDGE = 16
_SIGNATURE_BATCH_BYTES = 600_000


class _SimilarityCriteria(NamedTuple):
    shingle_words: int
    similarity: Fraction
    index: HammingIndex

    def read(self, signatures: pa.Array) -> np.ndarray:
        return (
            array_to_buffers(signatures)[0]
            .view(SYMBOL_DTYPE)
            .reshape(-1, self.index.symbols)
        )

    def is_similar(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return (
            overlap * self.similarity.denominator
            >= (size_sum - overlap) * self.similarity.numerator
        )


def _compute_signatures(texts: DataFrame, criteria: _SimilarityCriteria) -> DataFrame:
    """Compute each row's shingle count, a 128-bit `digest` of its shingle set, and its MinHash `signature`."""
    schema = StructType(
        [
            texts.schema["key"],
            *StructType.fromDDL("n_shingles long, digest binary, signature binary"),
        ]
    )

    def compute_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], criteria.shingle_words)
            signatures = criteria.index.signatures(sets)
            packed = array_from_buffers(
                signatures, np.arange(len(sets) + 1) * signatures[0].nbytes, pa.binary()
            )
            digests = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
            yield pa.record_batch(
                [batch["key"], pa.array(map(len, sets)), digests, packed],
                names=schema.names,
            )

    return texts.mapInArrow(compute_sketches, schema)


def _bucket_members(nodes: DataFrame, criteria: _SimilarityCriteria) -> DataFrame:
    """Return `bucket` and `node` for the index keys shared by multiple nodes.

    Nodes that collide within an Arrow batch are already known to share their key. Only one representative has to be
    shuffled to that key's partition, so a hot key sends only one row per batch to it.
    """

    def explode_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SIGNATURE_BATCH_BYTES, "signature"):
            keys = criteria.index.keys(criteria.read(batch["signature"]))
            order = np.argsort(keys, axis=None)
            buckets = keys.ravel()[order]
            node = batch["node"].to_numpy()[order // keys.shape[1]]
            bounds = run_bounds(buckets)
            partial_counts = np.zeros(len(buckets), np.int8)
            partial_counts[bounds[:-1]] = np.minimum(np.diff(bounds), 2)
            yield pa.record_batch(
                {"bucket": buckets, "node": node, "speaks_for": partial_counts}
            )

    node_keys = nodes.select("node", "signature").mapInArrow(
        explode_keys, "bucket long, node long, speaks_for byte"
    )
    member_count = F.sum("speaks_for").over(
        Window.partitionBy("bucket", F.expr("IF(speaks_for = 0, node, NULL)"))
    )
    return (
        node_keys.withColumn("company", member_count)
        .filter("company != 1")
        .select("bucket", "node")
    )


def _with_bucket_leaders(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket, with their most frequent (`favourite`) and smallest (`senior`) leader."""
    leaders = members.groupBy("bucket").agg(F.min("node").alias("leader"))
    node_leaders = (
        join_on(members, leaders, ["bucket"])
        .repartition("node")
        .groupBy("node")
        .agg(
            F.mode("leader", deterministic=True).alias("favourite"),
            F.min("leader").alias("senior"),
        )
    )
    return nodes.join(node_leaders, "node").withColumn(
        "weight", F.col("n_shingles") + _NODE_WEIGHT
    )


def _assign_comparison_batches(
    probes: DataFrame, max_weight: ConfigurableLimit = MAX_BATCH_SHINGLES
) -> DataFrame:
    """Assign each probe node a batch id (`meeting`), salting each `host` into as many batches as its total weight needs."""
    num_batches = F.ceil(F.sum("weight") / max_weight.of(probes)).alias("meetings")
    skewed_hosts = stage_with_broadcast_hint(
        probes.groupBy("host").agg(num_batches).filter("meetings > 1")
    )
    salt = F.pmod(F.xxhash64(*probes.columns), F.coalesce("meetings", F.lit(1)))
    return join_on(probes, skewed_hosts, ["host"], "left").withColumn(
        "meeting", F.xxhash64("host", salt)
    )


def _build_initial_batches(candidates: DataFrame) -> DataFrame:
    """Assign every node to a batch of its most frequent leader (`trip` 0).

    A sample of nodes is also assigned to their smallest leader. These bridge the batches of a large group even if its
    leaders are outliers.
    """
    leaders_expr = f"IF(pmod(xxhash64(node), {_NODES_PER_BRIDGE}) = 0, array(favourite, senior), array(favourite))"
    return _assign_comparison_batches(
        candidates.selectExpr(
            "node", "weight", f"posexplode({leaders_expr}) AS (trip, host)"
        )
    )


def _find_unresolved_buckets(grouped: DataFrame) -> DataFrame:
    """Return the buckets with multiple `groups`, their `largest` group and their tile grid size (`down` by `across`)."""
    tile_size = MAX_TILE_NODES.of(grouped)
    return stage_with_broadcast_hint(
        grouped.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("count(*) AS groups"),
            F.expr("max_by(group, count) AS largest"),
            F.expr(f"ceil((sum(count) - max(count)) / {tile_size}) AS down"),
            F.expr(f"ceil(sum(count) / {tile_size}) AS across"),
        )
        .filter("groups > 1")
    )


def find_isolated_nodes(
    nodes: DataFrame, shingle_words: int, similarity: Fraction
) -> DataFrame:
    """Return the nodes that share too few shingles with all other groups combined to match a node in another `group`."""

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], shingle_words)
            repeated_rows = batch.drop_columns("text").take(
                np.repeat(np.arange(len(sets)), list(map(len, sets)))
            )
            yield repeated_rows.append_column(
                "shingle", pa.array(np.concatenate(sets).view(np.int64))
            )

    shingles = nodes.select("node", "group", "text").mapInArrow(
        explode_shingles, "node long, group long, shingle long"
    )
    shared = (
        shingles.groupBy("shingle")
        .agg(F.expr("min(group) != max(group) AS is_shared"))
        .filter("is_shared")
    )
    isolated_expr = f"count(is_shared) * {similarity.denominator} < count(*) * {similarity.numerator} AS is_alone"
    return (
        join_on(shingles, shared, ["shingle"], "left")
        .groupBy("node")
        .agg(F.expr(isolated_expr))
        .filter("is_alone")
    )


def _drop_isolated_nodes(
    nodes: DataFrame, texts: DataFrame, criteria: _SimilarityCriteria
) -> DataFrame:
    node_texts = texts.join(
        stage_with_broadcast_hint(nodes.select("node", "group").distinct()), "node"
    )
    isolated = stage_with_broadcast_hint(
        find_isolated_nodes(node_texts, criteria.shingle_words, criteria.similarity)
    )
    return stage(nodes.join(isolated, "node", "left_anti"))


def _find_hot_nodes(
    grouped: DataFrame, unresolved: DataFrame, criteria: _SimilarityCriteria
) -> DataFrame:
    """Return the nodes that are outside the largest group in many hot buckets. Tiling would compare them repeatedly."""
    hot_buckets = unresolved.filter(f"groups > {HOT_BUCKET_GROUPS.of(grouped)}")
    return (
        join_on(grouped, hot_buckets, ["bucket"])
        .filter("group != largest")
        .groupBy("node", "group")
        .count()
        .filter(f"count * {_KEYS_PER_HOT_KEY} >= {criteria.index.key_count}")
        .drop("count")
    )


def _build_block_batches(hot_nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Assign hot nodes to comparison batches, on the probe side (`is_guest`), the build side (`is_host`) or both.

    Any two nodes that share a bucket but not a group end up on opposite sides of some batch. Nodes are partitioned into
    blocks by their smallest leader (`senior`). For each pair of blocks, the one with less weight is the probe side.
    """
    partitioned = _assign_comparison_batches(
        hot_nodes.selectExpr("node", "group", "weight", "senior AS host"),
        MAX_BLOCK_SHINGLES,
    )
    node_blocks = stage(
        partitioned.selectExpr("node", "group", "weight", "meeting AS ward")
    )
    block_ranks = node_blocks.groupBy("ward").agg(
        F.expr("struct(sum(weight) AS weight, ward) AS rank")
    )
    block_members = members.join(
        stage_with_broadcast_hint(join_on(node_blocks, block_ranks, ["ward"])), "node"
    )
    bucket_blocks = block_members.groupBy("bucket", F.expr("rank AS host_rank")).agg(
        F.expr("IF(min(group) = max(group), min(group), NULL) AS only_group")
    )
    probe_targets = (
        join_on(block_members, bucket_blocks, ["bucket"])
        .filter("rank <= host_rank AND NOT group <=> only_group")
        .selectExpr("node", "group", "weight", "host_rank.ward AS host")
    )
    probe_side = stage(
        _assign_comparison_batches(stage(probe_targets.distinct()), MAX_BLOCK_SHINGLES)
    )
    build_side = join_on(
        probe_side.selectExpr("host AS ward", "meeting").distinct(),
        node_blocks,
        ["ward"],
    )
    key_cols = ["meeting", "node", "group"]
    return (
        probe_side.selectExpr(*key_cols, "true AS visits")
        .union(build_side.selectExpr(*key_cols, "false AS visits"))
        .groupBy(*key_cols)
        .agg(
            F.expr("bool_or(visits) AS is_guest"),
            F.expr("bool_or(NOT visits) AS is_host"),
        )
    )


def _get_unresolved_members(
    grouped: DataFrame,
    unresolved: DataFrame,
    texts: DataFrame,
    criteria: _SimilarityCriteria,
) -> DataFrame:
    """Join the `unresolved` buckets to their members, dropping isolated nodes from buckets that span multiple tiles."""
    single_tile = join_on(grouped, unresolved.filter("across = 1"), ["bucket"])
    if unresolved.filter("across > 1").isEmpty():
        return single_tile
    multi_tile = stage(
        join_on(grouped, unresolved.filter("across > 1"), ["bucket"], "left_semi")
    )
    matchable = _drop_isolated_nodes(multi_tile, texts, criteria)
    return single_tile.unionByName(
        join_on(matchable, _find_unresolved_buckets(matchable), ["bucket"])
    )


def _build_tiles(unresolved_members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Split each bucket's comparison matrix into tiles.

    Every cross-group pair has a node `outside` the bucket's largest group, so only those are rows. All nodes are columns.
    """
    column_tiles = (
        "transform(sequence(0, down - 1), line -> line * across + own_column)"
    )
    row_tiles = "IF(outside, sequence(own_row * across, own_row * across + across - 1), array())"
    return (
        unresolved_members.join(candidates.select("node", "signature"), "node")
        .withColumn("outside", F.expr("group != largest"))
        .withColumn("own_row", F.expr("pmod(xxhash64(node), down)"))
        .withColumn("own_column", F.expr("pmod(xxhash64(node), across)"))
        .withColumn(
            "place", F.expr(f"explode(array_union({column_tiles}, {row_tiles}))")
        )
        .selectExpr(
            "xxhash64(bucket, place) AS tile",
            "outside AND place div across = own_row AS is_row",
            "place % across = own_column AS is_column",
            *("outside", "node", "group", "seat", "signature"),
        )
    )


def _find_candidate_pairs(tiles: DataFrame, criteria: _SimilarityCriteria) -> DataFrame:
    """Find cross-group pairs with close signatures that have not been compared yet.

    Returns one `node` of each pair, with the other node's initial batch (`seat`) as `host`.
    """

    def search_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in rebatch_by_group(batches, "tile"):
            signatures = criteria.read(batch["signature"])
            is_row, is_column, outside, node, group, initial_batch = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("is_row", "is_column", "outside", "node", "group", "seat")
            )
            # Column nodes sort first in a tile: the largest group, then the others by node id. So a row's candidates
            # are a prefix of the tile, and two nodes outside that group are compared only once.
            rank = np.where(
                is_column, np.where(outside, node, -1), np.iinfo(np.int64).max
            )
            rows = np.flatnonzero(is_row)
            target_batches = defaultdict(set)
            tile = np.searchsorted(bounds, rows, "right")
            for row, start, end in zip(
                rows.tolist(), bounds[tile - 1].tolist(), bounds[tile].tolist()
            ):
                end = start + rank[start:end].searchsorted(node[row])
                neighbors = (
                    start
                    + criteria.index.is_close(
                        signatures[row], signatures[start:end]
                    ).nonzero()[0]
                )
                if len(neighbors):
                    unchecked = neighbors[
                        (group[neighbors] != group[row])
                        & (initial_batch[neighbors] != initial_batch[row])
                    ]
                    target_batches[node[row]].update(initial_batch[unchecked].tolist())
            batch_ids = pa.array(
                map(list, target_batches.values()), pa.list_(pa.int64())
            )
            yield pa.record_batch(
                {"node": pa.array(list(target_batches), pa.int64()), "seats": batch_ids}
            )

    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile", F.desc("is_column"), "outside", "node")
        .mapInArrow(search_tiles, "node long, seats array<long>")
        .groupBy("node")
        .agg(F.expr("array_distinct(flatten(collect_set(sort_array(seats)))) AS seats"))
        .select("node", F.explode("seats").alias("host"))
    )


def _build_candidate_batches(pairs: DataFrame, assigned_nodes: DataFrame) -> DataFrame:
    """Batch each candidate node with all members of the initial batch that it is paired with."""
    probes = _assign_comparison_batches(pairs.join(assigned_nodes, "node"))
    targets = join_on(
        probes.selectExpr("host AS seat", "meeting").distinct(),
        assigned_nodes,
        ["seat"],
    )
    return probes.select("meeting", "node", "group").union(
        targets.select("meeting", "node", "group")
    )


def _merge_similar(
    groups: np.ndarray,
    signatures: np.ndarray,
    sets: list[np.ndarray],
    criteria: _SimilarityCriteria,
) -> None:
    """Relabel `groups` in place so that nodes with close signatures and similar shingle sets share a label."""
    sizes = np.array([len(shingles) for shingles in sets])
    for i in range(len(sets) - 1):
        candidates = i + 1 + np.flatnonzero(groups[i + 1 :] != groups[i])
        candidates = candidates[
            criteria.index.is_close(signatures[i], signatures[candidates])
        ]
        if len(candidates):
            overlap = shared_counts(sets[i], [sets[j] for j in candidates])
            matches = candidates[
                criteria.is_similar(overlap, sizes[i] + sizes[candidates])
            ]
            groups[np.isin(groups, groups[matches])] = groups[i]


def _merge_similar_in_block(
    groups: np.ndarray,
    signatures: np.ndarray,
    sets: list[np.ndarray],
    criteria: _SimilarityCriteria,
    is_guest: np.ndarray,
    is_host: np.ndarray,
) -> None:
    """Like `_merge_similar`, but only compare the probe side (`is_guest`) with the build side (`is_host`).

    Most of these pairs have close signatures but fall below the similarity threshold.
    """
    build_nodes = np.flatnonzero(is_host)
    overlap_index = OverlapIndex([sets[node] for node in build_nodes])
    for probe in np.flatnonzero(is_guest):
        if (in_other_group := groups[build_nodes] != groups[probe]).any():
            overlap = overlap_index.shared_counts(sets[probe])
            similar = build_nodes[
                in_other_group
                & criteria.is_similar(overlap, len(sets[probe]) + overlap_index.sizes)
            ]
            if len(
                matches := similar[
                    criteria.index.is_close(signatures[probe], signatures[similar])
                ]
            ):
                groups[np.isin(groups, groups[matches])] = groups[probe]


def _compare_and_merge_groups(
    nodes: DataFrame,
    batch_members: DataFrame,
    texts: DataFrame,
    criteria: _SimilarityCriteria,
    merge_fn: Callable = _merge_similar,
) -> DataFrame:
    """Compare the texts within each batch, and assign the same `group` to all `nodes` whose groups are connected.

    Columns of `batch_members` other than `meeting`, `node` and `group` are passed to `merge_fn` as keyword arguments.
    """
    flag_cols = batch_members.drop("meeting", "node", "group").columns

    def verify_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, bounds in rebatch_by_group(slice_batches(batches), "meeting"):
            sets = [
                shingles
                for part in slice_batches([batch])
                for shingles in shingle_sets(part["text"], criteria.shingle_words)
            ]
            signatures = criteria.read(batch["signature"])
            old_groups = batch["group"].to_numpy()
            new_groups, flags = old_groups.copy(), {
                name: batch[name].to_numpy(zero_copy_only=False) for name in flag_cols
            }
            for start, end in pairwise(bounds):
                batch_flags = {name: flag[start:end] for name, flag in flags.items()}
                merge_fn(
                    new_groups[start:end],
                    signatures[start:end],
                    sets[start:end],
                    criteria,
                    **batch_flags,
                )
            yield pa.record_batch(
                {
                    "src": old_groups[old_groups != new_groups],
                    "dst": new_groups[old_groups != new_groups],
                }
            )

    batched_texts = (
        texts.join(stage_with_broadcast_hint(batch_members), "node")
        .repartition("meeting")
        .sortWithinPartitions("meeting", "node")
    )
    # Connected components needs randomly ordered keys, so prefix each group id with its hash.
    keys = [
        f"unhex(format_string('%016x%016x', xxhash64({endpoint}), {endpoint})) AS {endpoint}"
        for endpoint in ("src", "dst")
    ]
    edges = batched_texts.mapInArrow(
        verify_candidates, "src long, dst long"
    ).selectExpr("0 AS scope", *keys)
    group_mapping = node_components(edges).selectExpr(
        *[
            f"bigint(conv(hex(substring({key}, 9)), 16, 10))"
            for key in ("node", "component")
        ]
    )
    mapped_nodes = join_on(
        nodes,
        stage_with_broadcast_hint(group_mapping.toDF("group", "merged")),
        ["group"],
        "left",
    )
    return mapped_nodes.withColumn("group", F.coalesce("merged", "group")).drop(
        "merged"
    )


def _cluster_nodes(
    nodes: DataFrame, texts: DataFrame, criteria: _SimilarityCriteria
) -> DataFrame:
    """Return `node` and `group` for every node that shares a bucket with another."""
    members = stage(_bucket_members(nodes, criteria))
    candidates = stage(_with_bucket_leaders(members, nodes))
    candidate_texts = (
        texts.join(stage_with_broadcast_hint(candidates).select("key", "node"), "key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    texts = stage(candidate_texts.join(candidates.select("node", "signature"), "node"))

    initial_batches = _build_initial_batches(candidates)
    batch_members = initial_batches.selectExpr(
        "meeting", "explode(array(node, host)) AS node"
    ).distinct()
    assigned_nodes = initial_batches.filter("trip = 0").selectExpr(
        "node", "weight", "meeting AS seat", "node AS group"
    )
    assigned_nodes = stage_with_broadcast_hint(
        _compare_and_merge_groups(
            assigned_nodes,
            batch_members.withColumn("group", F.col("node")),
            texts,
            criteria,
        )
    )

    grouped = members.join(assigned_nodes.drop("weight"), "node")
    unresolved = _find_unresolved_buckets(grouped)
    hot_nodes = stage(_find_hot_nodes(grouped, unresolved, criteria))
    if row_count(hot_nodes):
        if row_count(matchable := _drop_isolated_nodes(hot_nodes, texts, criteria)):
            batch_members = _build_block_batches(
                matchable.join(candidates, "node"), members
            )
            assigned_nodes = stage_with_broadcast_hint(
                _compare_and_merge_groups(
                    assigned_nodes,
                    batch_members,
                    texts,
                    criteria,
                    _merge_similar_in_block,
                )
            )
        # All matches between hot nodes are now known, so the tile search can treat them as a single group.
        flagged_nodes = assigned_nodes.join(
            hot_nodes.selectExpr("node", "-1L AS crowd"), "node", "left"
        )
        grouped = members.join(
            stage_with_broadcast_hint(
                flagged_nodes.selectExpr(
                    "node", "seat", "coalesce(crowd, group) AS group"
                )
            ),
            "node",
        )
        unresolved = _find_unresolved_buckets(grouped)

    unresolved_members = _get_unresolved_members(grouped, unresolved, texts, criteria)
    pairs = stage(
        _find_candidate_pairs(_build_tiles(unresolved_members, candidates), criteria)
    )
    groups = assigned_nodes.select("node", "group")
    if not row_count(pairs):
        return groups
    return stage_with_broadcast_hint(
        _compare_and_merge_groups(
            groups, _build_candidate_batches(pairs, assigned_nodes), texts, criteria
        )
    )


def _components(
    docs: DataFrame, key: Column, text_col: str, criteria: _SimilarityCriteria
) -> DataFrame:
    """Return each row's `key`, `n_shingles`, and the key of the `first` row in its connected component."""
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(key.alias("key"), sanitize_text(text_col).alias("text"))
    sketches = stage(_compute_signatures(texts, criteria))
    first_key = F.expr("min_by(key, struct(isnull(key.id), key))")
    nodes = stage(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(first_key.alias("key"), F.first("signature").alias("signature"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    grouped = nodes.join(_cluster_nodes(nodes, texts, criteria), "node", "left")
    representatives = stage_with_broadcast_hint(
        grouped.filter("group IS NOT NULL")
        .groupBy("group")
        .agg(first_key.alias("first"))
    )
    labelled_nodes = join_on(
        grouped.withColumn("group", F.coalesce("group", "node")),
        representatives,
        ["group"],
        "left",
    )
    labelled = join_on(
        sketches,
        labelled_nodes.selectExpr("digest", "coalesce(first, key) AS first"),
        ["digest"],
        "left",
    )
    return labelled.selectExpr("key", "n_shingles", "coalesce(first, key) AS first")


def _build_criteria(
    shingle_words: int, similarity: float, index: HammingIndex
) -> _SimilarityCriteria:
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingle_words must be positive, and similarity above 0 and at most 1."
        )
    expected_distance = index.symbols * (1 - similarity)
    if index.radius < expected_distance + 3 * (expected_distance * similarity) ** 0.5:
        raise ValueError(
            "The index's radius would miss many pairs of that similarity; give it shorter chunks."
        )
    return _SimilarityCriteria(
        shingle_words, Fraction(similarity).limit_denominator(1_000_000), index
    )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: float = 0.75,
    shingle_words: int = 5,
    index: HammingIndex = HammingIndex(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Link documents whose shingle sets meet the Jaccard `similarity` threshold, and label the connected components.

    Returns one row per input row: its id, `n_shingles`, `component_id` (the smallest id in the component, nulls last)
    and `kept` (whether the row has that id). A text shorter than `shingle_words` counts as one shingle. Texts that are
    null or have no words are never linked. Very long texts are compared in full. Duplicate rows get the same result,
    other columns are dropped, and empty input gives empty output.
    """
    labelled = _components(
        docs,
        row_key(id_col, text_col),
        text_col,
        _build_criteria(shingle_words, similarity, index),
    )
    return labelled.select(
        F.col("key.id").alias(id_col),
        "n_shingles",
        F.expr("first.id AS component_id"),
        F.expr("key.id <=> first.id AS kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.75,
    shingle_words: int = 5,
    index: HammingIndex = HammingIndex(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` component: the one with the smallest id, with all its columns."""
    key = row_key(id_col, text_col)
    labelled = _components(
        docs, key, text_col, _build_criteria(shingle_words, similarity, index)
    )
    return select_rows_by_key(docs, key, labelled, F.expr("max(int(key <=> first))"))
