import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from tablegap.llm.gnat import Gnat, sqrt_bounds
from tablegap.llm.vector_codes import compress_vectors, fit_codebooks, decode_vector
from tests.helpers import INF, NAN, normalize_rows, create_df, parametrize_plans
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    nulls_last_key,
    with_conflicting_columns,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force_nearest(queries, entries):
    squared_distances = ((queries[:, None] - entries[None]) ** 2).sum(axis=2)
    return squared_distances.argmin(axis=1), squared_distances.min(axis=1)


def brute_force_quantise(rows, num_subspaces=4, entries=256, num_iterations=4):
    """Return the product quantisation codebooks and the id, label, code and error of each valid row."""
    valid_rows = [
        row
        for row in rows
        if row[1] and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    valid_rows.sort(key=lambda row: (nulls_last_key(row[0]), row[1]))
    scaled_vectors = np.array(
        [[math.floor(1024 * x) for x in vector] for _, vector, _ in valid_rows]
    )
    codebooks, nearest_results = [], []
    for subvectors in np.split(scaled_vectors, num_subspaces, axis=1):
        codebook = subvectors[:entries].copy()
        for _ in range(num_iterations):
            assignments = brute_force_nearest(subvectors, codebook)[0]
            for index in set(assignments):
                codebook[index] = (
                    subvectors[assignments == index].sum(axis=0)
                    // (assignments == index).sum()
                )
        codebooks.append(codebook)
        nearest_results.append(brute_force_nearest(subvectors, codebook))
    codes, errors = np.array(nearest_results).transpose(1, 2, 0).tolist()
    return np.array(codebooks), [
        (row[0], row[2], bytes(c), sum(e))
        for row, c, e in zip(valid_rows, codes, errors)
    ]


@pytest.mark.parametrize("spread", [1, 3, 200, 2**27])
@pytest.mark.parametrize("width", [1, 2, 16])
@pytest.mark.parametrize("split_points", [2, 16])
def test_gnat_matches_brute_force_with_ties_and_duplicates(spread, width, split_points):
    rng = np.random.default_rng(spread + width)
    for size in (1, 2, 17, 256):
        entries, queries = (
            rng.integers(-spread, spread + 1, (count, width)) for count in (size, 400)
        )
        queries = np.vstack([queries, entries, (entries + entries[::-1]) // 2])
        result = Gnat(entries, split_points).nearest(queries)
        assert np.array_equal(result[:2], brute_force_nearest(queries, entries))


def test_gnat_prunes_most_of_a_clustered_codebook():
    rng = np.random.default_rng(1)
    centres = rng.integers(-1000, 1000, (12, 16))
    entries, queries = (
        centres[rng.integers(12, size=count)] + rng.integers(-40, 40, (count, 16))
        for count in (256, 500)
    )
    assert Gnat(entries).nearest(queries).measured.mean() < 256 / 6


def test_sqrt_bounds_are_exact_beyond_double_precision():
    squares = [
        root**2 + offset
        for root in (1, 2, 94_906_267, 2**31 - 1)
        for offset in (-1, 0, 1)
    ]
    floor, ceiling = sqrt_bounds(np.array(squares))
    assert floor.tolist() == [math.isqrt(square) for square in squares]
    assert ceiling.tolist() == [
        square and math.isqrt(square - 1) + 1 for square in squares
    ]


@pytest.mark.parametrize("entries", [5, 256])
@parametrize_plans("usual")
def test_codes_match_brute_force_on_edge_case_rows(spark, entries):
    rng = np.random.default_rng(2)
    vectors = (rng.integers(-6, 6, (150, 8)) / 2048).tolist()
    rows = [(149 - i, vector, i % 3 or None) for i, vector in enumerate(vectors)]
    rows += [
        rows[149],
        rows[149],
        (0, vectors[0], 1),
        (None, vectors[1], 1),
        (None, [-1e-30] * 8, None),
    ]
    rows += [
        (-1, None, 1),
        (-2, [], 1),
        *[(-3, [0.5] * 7 + [invalid], 1) for invalid in (None, NAN, INF, -INF)],
    ]
    wrong_dimension_rows = [(-4, [0.5] * 7, 1), (-5, [0.5] * 40_000, 1)]
    df = with_conflicting_columns(
        create_df(spark, rows + wrong_dimension_rows, EMBEDDINGS_SCHEMA)
    ).repartition(3)

    codebooks = fit_codebooks(df, entries=entries)
    encoded_df = compress_vectors(df.withColumn("code", df.label), codebooks)
    expected_entries, expected = brute_force_quantise(rows, entries=entries)
    assert np.array_equal(codebooks.entries, expected_entries)
    assert encoded_df.columns == [
        "vec_id",
        "label",
        *CONFLICTING_COLUMNS,
        "code",
        "error",
    ]
    assert normalize_rows(
        encoded_df.select("vec_id", "label", "code", "error")
    ) == normalize_rows(expected)


@parametrize_plans("usual")
def test_reported_error_matches_reconstruction_error(spark):
    scaled_vectors = np.random.default_rng(3).integers(-500, 500, (60, 6))
    df = create_df(
        spark,
        [(vec_id, vector / 1024, 0) for vec_id, vector in enumerate(scaled_vectors)],
        EMBEDDINGS_SCHEMA,
    )
    codebooks = fit_codebooks(df, parts=3, entries=8, rounds=2)
    encoded_df = compress_vectors(df, codebooks)
    for vec_id, error, vector in encoded_df.select(
        "vec_id", "error", decode_vector("code", codebooks)
    ).collect():
        assert ((np.array(vector) * 1024 - scaled_vectors[vec_id]) ** 2).sum() == error
    assert normalize_rows(
        create_df(spark, [(None,)], "code binary").select(
            decode_vector("code", codebooks)
        )
    ) == [(None,)]


@pytest.mark.parametrize("rows", [[], [(1, None, 1), (2, [], 1), (3, [1.0], None)]])
@parametrize_plans("usual")
def test_returns_no_codes_without_valid_vectors(spark, rows):
    df = create_df(spark, rows, EMBEDDINGS_SCHEMA)
    assert compress_vectors(df, fit_codebooks(df)).collect() == []


@parametrize_plans("usual")
def test_raises_when_distances_would_overflow(spark):
    df = create_df(spark, [(1, [1.0] * 4, 0), (2, [1e30] * 4, 0)], EMBEDDINGS_SCHEMA)
    with pytest.raises(ValueError, match="too large"):
        fit_codebooks(df)
    with pytest.raises(PythonException, match="too large"):
        compress_vectors(df, fit_codebooks(df.filter("vec_id = 1"), rounds=0)).collect()
