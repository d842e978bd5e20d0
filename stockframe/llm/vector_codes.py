"""Compress embeddings to a few bytes each with integer product quantisation.

Each vector is split into subvectors (parts), and each subvector is replaced by the index of the nearest
centroid in that part's codebook, found with a ``Gnat``. Codebooks are trained on all rows with Lloyd's
algorithm. Each task emits one partial sum per centroid, so no vectors are shuffled, and integer arithmetic
makes the result independent of partitioning and task retries.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockframe.functions.columns import (
    ColumnOrName,
    column,
    unique_column_name,
    quoted_col,
)
from stockframe.llm import ragged
from stockframe.llm.expressions import collection_literal
from stockframe.llm.gnat import Gnat
from stockframe.llm.vectors import as_matrix, is_finite
from stockframe.storage import Files, stage

_MAX_COMPONENT = 2.0**62
_SUM_TYPE = pa.decimal128(38)
_CODEBOOKS_FILENAME = "codebooks.json"


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Product quantisation codebooks. ``entries[part, index]`` is an integer centroid in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        *,
        parts: int = 8,
        entries: int = 16,
        rounds: int = 6,
        scale: int = 4096,
    ) -> Codebooks:
        """Initialize centroids from the vectors with the lowest ids, then run ``rounds`` Lloyd iterations.

        Means are rounded down. The centroid of an empty cluster is unchanged, and a table with fewer rows than
        ``entries`` gets fewer centroids. Vectors that are null or have a null or non-finite component are skipped.
        Rows are not deduplicated. During initialization, ties on id are broken by vector and null ids sort last.
        The subvector width is derived from the longest vector.
        """
        if parts < 1 or not 1 <= entries <= 256:
            raise ValueError(
                "There must be at least one part, and an index must fit into one byte."
            )
        vectors = df.select(
            quoted_col(id_col).alias("id"), quoted_col(vector_col).alias("vector")
        )
        staged = stage(
            vectors.where(is_finite("vector")), longest=F.max(F.size("vector"))
        )
        width = math.ceil((staged.totals["longest"] or 1) / parts)
        initial_vectors = (
            staged.rows.orderBy(F.asc_nulls_last("id"), "vector")
            .limit(entries)
            .toArrow()["vector"]
        )
        codebooks = cls(_cut(initial_vectors, parts, width, scale), scale)
        for _ in range(rounds if len(initial_vectors) else 0):
            codebooks = codebooks._moved(staged.rows.select("vector"))
        staged.release()
        return codebooks

    def refined(
        self, df: DataFrame, vector_col: str = "embedding", rounds: int = 6
    ) -> Codebooks:
        """Return the codebooks after up to ``rounds`` more iterations over ``df``, such as a later crawl.

        Rows are handled as in ``fit``. Stops early on convergence. Previously encoded vectors must be re-encoded.
        """
        staged = stage(
            df.select(quoted_col(vector_col).alias("vector")).where(is_finite("vector"))
        )
        codebooks = self
        for _ in range(rounds):
            previous = codebooks
            codebooks = codebooks._moved(staged.rows)
            if np.array_equal(previous.entries, codebooks.entries):
                break
        staged.release()
        return codebooks

    def encode(self, df: DataFrame, vector_col: str = "embedding") -> DataFrame:
        """Add a ``code`` of one byte per subvector, and its squared quantisation ``error`` in centroid units.

        A component x is converted to ``floor(scale * x)``, clipped to a magnitude of 2**62. An error that overflows
        a long is null. Short vectors are zero-padded; one too long for the codebooks raises. Ties go to the lower
        index. Rows whose vector is null or has a null or non-finite component are dropped. All others are kept,
        including duplicates, and existing ``code`` and ``error`` columns are overwritten.
        """

        @F.arrow_udf("struct<code: binary, error: long>")
        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            trees = list(map(Gnat, self.entries))
            for vectors in batches:
                matches = list(map(Gnat.nearest, trees, self._parts(vectors)))
                indexes = np.column_stack([match.index for match in matches]).astype(
                    np.uint8
                )
                codes = ragged.to_binary(
                    indexes.ravel(), np.arange(len(vectors) + 1) * len(trees)
                )
                errors = sum(match.square.astype(object) for match in matches)
                errors = pa.array(np.where(errors < 1 << 63, errors, None), pa.int64())
                yield pa.record_batch(
                    {"code": codes, "error": errors}
                ).to_struct_array()

        temp_col = unique_column_name("_coded", df)
        vector = quoted_col(vector_col)
        # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
        encoded = df.where(is_finite(vector)).withColumn(
            temp_col, encode_batches.asNondeterministic()(vector)
        )
        return encoded.withColumns(
            {field: F.col(temp_col)[field] for field in ("code", "error")}
        ).drop(temp_col)

    def decode(self, code: ColumnOrName) -> Column:
        """Reconstruct the approximate vector from a code. Returns null for null input."""
        codebooks = collection_literal(
            (self.entries / self.scale).tolist(), "array<array<array<double>>>"
        )

        def get_centroid(codebook: Column, part: Column) -> Column:
            return codebook[
                F.conv(F.hex(F.substring(code, part + 1, 1)), 16, 10).cast("int")
            ]

        return F.flatten(F.transform(codebooks, get_centroid)).alias("decoded")

    def pack(self, code: ColumnOrName) -> Column:
        """Pack two indexes per byte for storage. A no-op with more than 16 centroids. Returns null for null input."""
        return (
            F.unhex(F.regexp_replace(F.hex(code), "0(.)", "$1"))
            if self._fits_half_a_byte
            else column(code)
        )

    def unpack(self, packed: ColumnOrName) -> Column:
        """Restore the original code from the output of ``pack``."""
        digits = F.right(F.hex(packed), F.lit(len(self.entries)))
        return (
            F.unhex(F.regexp_replace(digits, ".", "0$0"))
            if self._fits_half_a_byte
            else column(packed)
        )

    def digest(self) -> str:
        """Return the SHA-256 of all centroid components in order, as a fingerprint to store with the codes."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the codebooks, which are required for decoding. Never overwrites existing codebooks in ``folder``."""
        metadata = {
            "scale": self.scale,
            "shape": self.entries.shape,
            "digest": self.digest(),
        }
        Files(spark, folder).write_text(
            _CODEBOOKS_FILENAME,
            json.dumps({**metadata, "components": self.entries.ravel().tolist()}),
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, digest: str | None = None
    ) -> Codebooks:
        """Load saved codebooks. Raises if they were modified or do not match ``digest``."""
        payload = json.loads(Files(spark, folder).read_text(_CODEBOOKS_FILENAME))
        codebooks = cls(
            np.array(payload["components"], np.int64).reshape(payload["shape"]),
            payload["scale"],
        )
        if codebooks.digest() != (expected := digest or payload["digest"]):
            raise ValueError(
                f"The codebooks in {folder} do not have the digest {expected}."
            )
        return codebooks

    @property
    def _fits_half_a_byte(self) -> bool:
        return self.entries.shape[1] <= 16

    def _parts(self, vectors: pa.Array) -> np.ndarray:
        parts, num_centroids, width = self.entries.shape
        if not num_centroids:
            raise ValueError("These codebooks were fitted without any vector.")
        return _cut(vectors, parts, width, self.scale)

    def _moved(self, vectors: DataFrame) -> Codebooks:
        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            trees = list(map(Gnat, self.entries))
            # Sum the upper and lower 32 bits separately to avoid overflow.
            upper, lower, counts = np.zeros((3, *self.entries.shape), np.int64)
            for batch in batches:
                for part, subvectors in enumerate(self._parts(batch["vector"])):
                    index = trees[part].nearest(subvectors).index
                    np.add.at(upper[part], index, subvectors >> 32)
                    np.add.at(lower[part], index, subvectors & 0xFFFFFFFF)
                    counts[part] += np.bincount(index, minlength=counts.shape[1])[
                        :, None
                    ]
            cells = np.flatnonzero(counts)
            totals = pa.array(
                ((upper.astype(object) << 32) + lower.astype(object)).take(cells),
                _SUM_TYPE,
            )
            yield pa.record_batch(
                {"cell": cells, "total": totals, "count": counts.take(cells)}
            )

        partial_sums = vectors.mapInArrow(
            compute_partial_sums, "cell long, total decimal(38, 0), count long"
        )
        centroids = self.entries.copy()
        for cell, total, count in (
            partial_sums.groupBy("cell").sum("total", "count").collect()
        ):
            centroids.flat[cell] = int(total) // count
        return Codebooks(centroids, self.scale)


def _cut(
    vectors: pa.Array | pa.ChunkedArray, parts: int, width: int, scale: int
) -> np.ndarray:
    """Scale vectors to integers and split them into an array of shape ``(parts, len(vectors), width)``."""
    matrix = as_matrix(vectors, np.float64)
    max_abs = _MAX_COMPONENT / scale
    if matrix.shape[1] > parts * width:
        raise ValueError(
            f"A vector of {matrix.shape[1]} components does not fit codebooks for {parts * width}."
        )
    scaled = np.zeros((len(matrix), parts * width), np.int64)
    scaled[:, : matrix.shape[1]] = np.floor(matrix.clip(-max_abs, max_abs) * scale)
    return np.ascontiguousarray(
        scaled.reshape(len(matrix), parts, width).swapaxes(0, 1)
    )
