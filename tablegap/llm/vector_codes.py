"""Product quantisation: encode each subvector as one byte, the index of the nearest centroid in its codebook.

All arithmetic is on integers, so results do not depend on partitioning or row order. Each training iteration is one
scan, in which tasks search a tree of centroids (see `gnat`) and return partial sums. Vectors are never shuffled.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegap.llm.batches import array_from_buffers, array_to_buffers
from tablegap.llm.gnat import Gnat

_MAX_CODEBOOK_ENTRIES = 256
_MAX_SQUARED_DISTANCE = 2**62
_SUMS_SCHEMA = "place int, members long, total long"


class Codebooks(NamedTuple):
    """One codebook per subvector. `entries[part, index]` is a centroid in fixed-point units of 1 / `scale`."""

    entries: np.ndarray
    scale: int

    @property
    def dimension(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def sha256(self) -> str:
        """Hash all centroid components as comma-separated decimals, to check that two sets of codes are comparable."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Split valid vectors into fixed-point subvectors, indexed by part, row and component."""
        scaled = np.floor(vectors.flatten().to_numpy().astype(np.float64) * self.scale)
        if (
            np.abs(scaled).max(initial=0)
            > math.isqrt(_MAX_SQUARED_DISTANCE // self.dimension) // 2
        ):
            raise ValueError(
                "A component is too large for exact 64-bit distances. Choose a smaller scale."
            )
        parts, _, subvector_dim = self.entries.shape
        return np.ascontiguousarray(
            scaled.reshape(len(vectors), parts, subvector_dim).swapaxes(0, 1), np.int64
        )


def _valid_vector_length(vector: Column) -> Column:
    """Return the vector length, or null if the vector is null or has a null or non-finite component."""
    return F.when(
        F.forall(vector, lambda component: F.abs(component.cast("double")) < math.inf),
        F.size(vector),
    )


def _infer_vector_length(vectors: DataFrame, parts: int) -> int:
    length_counts = vectors.groupBy(
        _valid_vector_length(F.col("vector")).alias("length")
    ).count()
    most_common = (
        length_counts.filter(f"length > 0 AND length % {parts} = 0")
        .orderBy(F.desc("count"), "length")
        .first()
    )
    return most_common.length if most_common else 0


def _update_centroids(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Move each centroid to the floored mean of its assigned subvectors. Centroids of empty clusters are unchanged."""

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trees = [Gnat(centroids) for centroids in codebooks.entries]
        counts, sums = np.zeros((2, *codebooks.entries.shape), np.int64)
        for batch in batches:
            for part, subvectors in enumerate(codebooks.cut(batch["vector"])):
                assignments = trees[part].nearest(subvectors).index
                counts[part] += np.bincount(assignments, minlength=counts.shape[1])[
                    :, None
                ]
                np.add.at(sums[part], assignments, subvectors)
        nonempty_idx = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {
                "place": nonempty_idx,
                "members": counts.flat[nonempty_idx],
                "total": sums.flat[nonempty_idx],
            }
        )

    cluster_stats = (
        vectors.select("vector")
        .mapInArrow(compute_partial_sums, _SUMS_SCHEMA)
        .groupBy("place")
        .sum("members", "total")
        .toArrow()
    )
    (flat_idx, counts, sums), centroids = (
        column.to_numpy() for column in cluster_stats
    ), codebooks.entries.copy()
    centroids.flat[flat_idx] = sums // counts
    return codebooks._replace(entries=centroids)


def fit_codebooks(
    rows: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Codebooks:
    """Fit a codebook for each of `parts` equal-length subvectors, with `rounds` k-means iterations on all valid vectors.

    Each component x is quantised to floor(`scale` * x). Centroids are initialised from the first `entries` vectors,
    ordered by id (nulls last) and then by vector. Fewer rows yield smaller codebooks, and empty input yields empty
    codebooks. Duplicate rows are each counted.

    A vector is valid if it is not null, has no null, NaN or infinite components, and matches the inferred dimension:
    the most common length divisible by `parts`, with ties going to the shortest. To prevent overflow, the job fails
    if a component's magnitude exceeds about 2**30 / `scale` / sqrt(dimension).
    """
    if (
        parts < 1
        or not 1 <= entries <= _MAX_CODEBOOK_ENTRIES
        or rounds < 0
        or scale <= 0
    ):
        raise ValueError(
            f"parts and scale must be positive, rounds not negative, and entries 1 to {_MAX_CODEBOOK_ENTRIES}."
        )
    vectors = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    codebooks = Codebooks(
        np.zeros((parts, 0, _infer_vector_length(vectors, parts) // parts), np.int64),
        scale,
    )
    if not codebooks.dimension:
        return codebooks
    vectors = filter_valid_vectors(vectors, codebooks, "vector")
    seed_vectors = (
        vectors.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).toArrow()
    )
    codebooks = codebooks._replace(
        entries=codebooks.cut(seed_vectors["vector"].combine_chunks())
    )
    for _ in range(rounds):
        codebooks = _update_centroids(vectors, codebooks)
    return codebooks


def filter_valid_vectors(
    rows: DataFrame, codebooks: Codebooks, vector_col: str = "embedding"
) -> DataFrame:
    """Return the rows whose vector has only finite components and matches the codebook dimension, with all columns."""
    return rows.filter(
        _valid_vector_length(F.col(vector_col)) == (codebooks.dimension or None)
    )


def compress_vectors(
    rows: DataFrame, codebooks: Codebooks, vector_col: str = "embedding"
) -> DataFrame:
    """Replace each vector with a binary `code` and its squared quantisation `error` in fixed-point units.

    Only rows that pass `filter_valid_vectors` are returned. Ties between centroids go to the lowest index. Each row is
    encoded independently, regardless of its id. Other columns are preserved, but existing `code` and `error` columns
    are overwritten.
    """

    @F.arrow_udf("code binary, error long")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees = [Gnat(centroids) for centroids in codebooks.entries if len(centroids)]
        for vectors in batches:
            matches = [
                tree.nearest(subvectors)
                for tree, subvectors in zip(trees, codebooks.cut(vectors))
            ]
            centroid_idx = np.column_stack([match.index for match in matches]).astype(
                np.uint8
            )
            codes = array_from_buffers(
                centroid_idx.ravel(),
                np.arange(len(vectors) + 1) * len(trees),
                pa.binary(),
            )
            yield pa.StructArray.from_arrays(
                [codes, sum(match.squared for match in matches)], ["code", "error"]
            )

    encoded = filter_valid_vectors(rows, codebooks, vector_col).withColumn(
        vector_col, encode(vector_col)
    )
    return encoded.withColumns(
        {name: F.col(vector_col)[name] for name in ("code", "error")}
    ).drop(vector_col)


def decode_vector(code: Column | str, codebooks: Codebooks) -> Column:
    """Reconstruct an approximate vector of doubles from `code`. A null code yields null."""

    @F.arrow_udf("array<double>")
    def restore(codes: pa.Array) -> pa.Array:
        parts, _, subvector_dim = codebooks.entries.shape
        centroid_idx, offsets = array_to_buffers(codes)
        scaled = codebooks.entries[
            np.arange(parts), centroid_idx.reshape(-1, parts)
        ].ravel()
        vector_offsets = (offsets * subvector_dim).astype(np.int32)
        return pa.ListArray.from_arrays(
            vector_offsets, scaled / codebooks.scale, mask=codes.is_null()
        )

    return restore(code)
