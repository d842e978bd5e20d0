"""Tests that product quantization codes match a brute-force Lloyd's algorithm using Python integers."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from stockframe.llm.gnat import Gnat
from stockframe.llm.queries import embedding_codes
from stockframe.llm.vector_codes import Codebooks
from tests.llm.samples import create_df, with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def find_nearest_centroid(point, entries) -> tuple[int, int]:
    return min(
        (sum((a - b) ** 2 for a, b in zip(point, centroid)), index)
        for index, centroid in enumerate(entries)
    )


def compute_reference_codes(
    vectors: list[list[float]], parts: int = 8, entries: int = 16
) -> tuple[list[tuple[bytes, int]], list]:
    """Return each vector's code and quantization error, along with the codebooks. Vectors must be sorted by ID."""
    subvector_dim = math.ceil(max(map(len, vectors)) / parts)
    int_vectors = [
        [math.floor(4096 * x) for x in vector]
        + [0] * (parts * subvector_dim - len(vector))
        for vector in vectors
    ]
    codebooks, nearest_by_part = [], []
    for part in range(parts):
        points = [
            vector[part * subvector_dim : (part + 1) * subvector_dim]
            for vector in int_vectors
        ]
        centroids = points[:entries]
        for _ in range(6):
            assignments = [
                find_nearest_centroid(point, centroids)[1] for point in points
            ]
            clusters = [
                [
                    point
                    for point, cluster_id in zip(points, assignments)
                    if cluster_id == index
                ]
                for index in range(len(centroids))
            ]
            centroids = [
                [sum(coords) // len(cluster) for coords in zip(*cluster)] or previous
                for cluster, previous in zip(clusters, centroids)
            ]
        codebooks.append(centroids)
        nearest_by_part.append(
            [find_nearest_centroid(point, centroids) for point in points]
        )
    return [
        (bytes(index for _, index in row), sum(error for error, _ in row))
        for row in zip(*nearest_by_part)
    ], codebooks


@pytest.mark.parametrize(
    ("spread", "unit", "width"),
    [(2, 1, 1), (3, 1, 3), (900, 1, 8), (4, 2**27 + 1, 2), (4, 2**59, 2)],
)
def test_gnat_matches_brute_force_with_ties_and_large_values(spread, unit, width):
    rng = np.random.default_rng(width)
    centroids, queries = (
        rng.integers(-spread, spread, (count, width)) * unit for count in (60, 400)
    )
    queries[::2] += rng.integers(-1, 2, (200, width))
    nearest = Gnat(centroids).nearest(queries)
    assert list(zip(nearest.square, nearest.index)) == [
        find_nearest_centroid(query, centroids.tolist()) for query in queries.tolist()
    ]


def test_gnat_prunes_most_distance_computations():
    rng = np.random.default_rng(0)
    centroids = rng.integers(0, 4096, (256, 2))
    queries = rng.integers(0, 4096, (1000, 2))
    assert Gnat(centroids).nearest(queries).measured < 0.15 * 256 * 1000


def test_sample_embedding_codes_match_reference(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id").to_pylist()
    expected, codebooks = compute_reference_codes([row["embedding"] for row in rows])
    digest = hashlib.sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        ).encode()
    ).hexdigest()
    error_by_label = Counter()
    for row, (_, error) in zip(rows, expected):
        error_by_label[row["label"]] += error
    assert sorted(embedding_codes(spark, data_dir).collect()) == [
        (row["vec_id"], code.hex(), error, error_by_label[row["label"]], digest)
        for row, (code, error) in zip(rows, expected)
    ]


def test_drops_invalid_vectors_and_keeps_duplicate_short_and_large_vectors(spark):
    vectors = (np.random.default_rng(1).integers(-3, 3, (40, 5)) / 4000).tolist()
    valid_rows = [
        (0, vectors[0]),
        *enumerate(vectors),
        (40, []),
        (41, [-0.5]),
        (42, [1e9] * 5),
        (None, vectors[3]),
    ]
    invalid_rows = [
        (-1, None),
        (-2, [1.0, None]),
        (-3, [math.nan]),
        (-4, [-math.inf] * 9),
    ]
    df = with_conflicting_columns(
        create_df(spark, valid_rows + invalid_rows, EMBEDDING_SCHEMA),
        "code",
        "vector",
        "_coded",
    )
    codebooks = Codebooks.fit(df, parts=3, entries=6)
    expected, expected_centroids = compute_reference_codes(
        [vector for _, vector in valid_rows], parts=3, entries=6
    )
    encoded_df = codebooks.encode(df)
    assert codebooks.entries.tolist() == expected_centroids and encoded_df.columns == [
        *df.columns,
        "error",
    ]
    assert Counter(
        map(tuple, encoded_df.select("vec_id", "code", "error").collect())
    ) == Counter((vec_id, *result) for (vec_id, _), result in zip(valid_rows, expected))
    assert (
        codebooks.encode(create_df(spark, [(0, [-1e300])], EMBEDDING_SCHEMA))
        .first()
        .error
        is None
    )


def test_small_input_decodes_losslessly_and_null_labels_form_one_group(spark, tmp_path):
    df = create_df(spark, [(1, [0.5, -0.25]), (2, [2.0, 0.0])], EMBEDDING_SCHEMA)
    codebooks = Codebooks.fit(df, parts=2)
    assert all(
        row.embedding == row.decoded
        for row in codebooks.encode(df).select("*", codebooks.decode("code")).collect()
    )

    labeled_rows = [
        (vec_id, [vec_id * vec_id / 100] * 8, vec_id % 2 or None)
        for vec_id in range(30)
    ]
    create_df(spark, labeled_rows, f"{EMBEDDING_SCHEMA}, label int").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    encoded_rows = sorted(embedding_codes(spark, str(tmp_path)).collect())
    assert [row.label_error for row in encoded_rows] == [
        sum(row.error for row in encoded_rows[vec_id % 2 :: 2]) for vec_id in range(30)
    ]


def test_input_without_valid_vectors_returns_no_rows(spark):
    for df in (
        create_df(spark, [], EMBEDDING_SCHEMA),
        create_df(spark, [(1, None)], EMBEDDING_SCHEMA),
    ):
        assert Codebooks.fit(df).encode(df).collect() == []


def test_saved_codebooks_round_trip_and_reject_overwrite_and_digest_mismatch(
    spark, tmp_path
):
    vectors = np.random.default_rng(2).normal(size=(60, 4)).tolist()
    path = str(tmp_path / "books")
    codebooks = Codebooks.fit(
        create_df(
            spark, [*enumerate(vectors[:30]), (-1, [1e15] * 4)], EMBEDDING_SCHEMA
        ),
        parts=2,
        rounds=1,
    )
    codebooks.save(spark, path)
    loaded = Codebooks.load(spark, path, codebooks.digest())
    held_out_df = create_df(spark, [*enumerate(vectors[30:])], EMBEDDING_SCHEMA)
    assert (loaded.entries.tolist(), loaded.scale) == (
        codebooks.entries.tolist(),
        codebooks.scale,
    )
    assert sorted(loaded.encode(held_out_df).collect()) == sorted(
        codebooks.encode(held_out_df).collect()
    )
    other_codebooks = Codebooks(codebooks.entries + 1, codebooks.scale)
    with pytest.raises(FileExistsError):
        other_codebooks.save(spark, path)
    with pytest.raises(ValueError, match="do not have the digest"):
        Codebooks.load(spark, path, other_codebooks.digest())


def test_refinement_resumes_training_and_stops_at_convergence(spark):
    vectors = np.random.default_rng(3).normal(size=(80, 4)).tolist()
    df = create_df(
        spark, [*enumerate(vectors), (-1, None), (-2, [math.nan])], EMBEDDING_SCHEMA
    )
    codebooks = Codebooks.fit(df, parts=2, entries=4, rounds=2).refined(df, rounds=4)
    assert (
        codebooks.entries.tolist()
        == compute_reference_codes(vectors, parts=2, entries=4)[1]
    )
    assert codebooks.refined(df.limit(0), rounds=10**6).digest() == codebooks.digest()


@pytest.mark.parametrize(
    ("parts", "entries", "size"), [(8, 16, 4), (3, 16, 2), (1, 2, 1), (4, 17, 4)]
)
def test_packed_codes_have_expected_size_and_round_trip(spark, parts, entries, size):
    codebooks = Codebooks(np.zeros((parts, entries, 1), np.int64), 4096)
    indexes = np.random.default_rng(parts).integers(0, entries, (200, parts)).tolist()
    codes_df = create_df(
        spark,
        [(None,), (bytes(parts),), *((bytes(row),) for row in indexes)],
        "code binary",
    )
    for code, packed, unpacked in codes_df.select(
        "code", codebooks.pack("code"), codebooks.unpack(codebooks.pack("code"))
    ).collect():
        assert unpacked == code and (
            packed is None if code is None else len(packed) == size
        )
