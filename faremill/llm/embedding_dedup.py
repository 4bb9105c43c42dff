"""Near-duplicate vectors, found by p-stable hashing and confirmed by their exact cosine.

The hash family is that of Datar, Immorlica, Indyk and Mirrokni, "Locality-Sensitive Hashing Scheme
Based on p-Stable Distributions" (2004).
"""

from __future__ import annotations

import itertools
import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    explode,
    length,
    lit,
    md5,
    size,
    unhex,
    xxhash64,
)

from faremill.llm import links
from faremill.llm.arrays import RaggedArray, mix64, chunk_slices
from faremill.llm.batches import make_chunked_udf
from faremill.sources.scratch import Workspace

# The widths of a cell that are tried, in distances between two unit vectors at the threshold.
BUCKET_WIDTHS = (2, 4, 6, 8)
ORTHOGONAL_DISTANCE = math.sqrt(2)
PROJECTION_BATCH_SIZE = 2**21
SEED = 1


class LSHTables(NamedTuple):
    """``count`` hash tables, each keyed by the cells of ``width`` along ``projections`` lines."""

    count: int
    projections: int
    width: float

    @classmethod
    def tuned(cls, vectors: int, threshold: float, recall: float) -> LSHTables:
        """The fewest tables that find a pair at the threshold with probability ``recall``.

        Keys get longer, and the tables more, until a vector can expect to meet less than one
        unrelated vector among so many, which keeps the work close to linear.
        """
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        near = math.sqrt(2 - 2 * threshold)

        def with_width(width: float) -> LSHTables:
            hit, stray = (
                collision_probability(apart, width)
                for apart in (near, ORTHOGONAL_DISTANCE)
            )
            for projections in itertools.count(1):
                count = math.ceil(math.log1p(-recall) / math.log1p(-(hit**projections)))
                if vectors * count * stray**projections < 1:
                    return cls(count, projections, width)

        return min(with_width(near * factor) for factor in BUCKET_WIDTHS)

    def keys(self, packed: pa.Array, dtype: type = np.float64) -> pa.Array:
        """Each vector's key in every table. The lines depend only on the number of dimensions."""
        vectors = RaggedArray.of_binary(packed, dtype)
        keys = np.empty((len(vectors), self.count), np.int64)
        lines = self.count * self.projections
        salts = mix64(np.arange(1, lines + 1)).view(np.int64)
        for dimensions in np.unique(vectors.lengths):
            random = np.random.default_rng([SEED, dimensions])
            directions = random.standard_normal((dimensions, lines))
            shifts = random.random(lines)
            rows = np.flatnonzero(vectors.lengths == dimensions)
            for part in chunk_slices(np.full(len(rows), lines), PROJECTION_BATCH_SIZE):
                matrix, norms = _scale_vectors(vectors.take(rows[part]))
                cells = np.floor(
                    matrix @ directions / (norms[:, None] * self.width) + shifts
                )
                hashes = mix64(cells.astype(np.int64) + salts).view(np.int64)
                keys[rows[part]] = hashes.reshape(-1, self.count, self.projections).sum(
                    axis=2
                )
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * self.count, keys.ravel()
        )


def collision_probability(distance: float, width: float) -> float:
    """The chance that two vectors this far apart fall in the same cell of one random line."""
    ratio = width / distance
    split_by_a_wall = -math.expm1(-(ratio**2) / 2) * math.sqrt(2 / math.pi) / ratio
    return math.erf(ratio / math.sqrt(2)) - split_by_a_wall


def find_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    recall: float = 0.9999,
) -> DataFrame:
    """One row per ``vec_id``: ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their cosine, in double precision, is ``threshold`` or more and their
    values of the column ``within``, if one is named, are equal and not null. A pair right at the
    threshold is found with probability ``recall``, closer ones more surely, and no bucket is
    capped; see :mod:`faremill.llm.links` for crowds. ``component_id`` is the smallest id that
    links lead to, and ``kept`` marks the vector with that id.

    A vector that is null, empty or zero, or holds a null or non-finite component, links with
    nothing, and neither do vectors of different lengths with each other. Rows with a null id are
    left out. Rows that share an id are one vector, chosen by hash if they differ.
    """
    group = lit("") if within is None else col(within).cast("string")
    # Single precision is stored and shuffled as it is, and widened only to compute.
    single = vectors.select("embedding").dtypes[0][1] == "array<float>"
    kind, dtype = (
        ("array<float>", np.float32) if single else ("array<double>", np.float64)
    )
    packed = arrow_udf(_serialize_embeddings, "binary")(col("embedding").cast(kind))
    items = vectors.select(
        col("vec_id").alias("id"),
        concat(size("embedding").cast("string"), lit(" "), group).alias("scope"),
        packed.alias("payload"),
    ).withColumns(
        {
            "digest": unhex(md5(concat(col("scope").cast("binary"), "payload"))),
            "bytes": length("payload"),
        }
    )
    with Workspace() as work:
        members, nodes = links.group_exact_duplicates(work, items)
        tables = LSHTables.tuned(nodes.count(), threshold, recall)
        keys = make_chunked_udf(partial(tables.keys, dtype=dtype), "array<long>")
        entries = nodes.select("node", "scope", explode(keys("payload")).alias("key"))
        entries = entries.select("node", xxhash64("scope", "key").alias("bucket"))
        buckets = work.store(links.drop_singleton_keys(entries, "bucket"))
        contents = nodes.select("node", "scope", "payload")
        measure = cosine_measure(threshold, dtype)
        groups = links.verify_and_cluster(
            work, members, nodes, buckets, contents, measure
        )
    return groups.selectExpr(
        "id AS vec_id", "n_links", "root AS component_id", "id = root AS kept"
    )


def cosine_measure(threshold: float, dtype: type) -> links.SimilarityMeasure:
    """The cosine of vectors with components of this type; their angle is a distance."""
    similar = partial(similar_vectors, dtype=dtype)
    centre = partial(mean_direction, dtype=dtype)
    return links.SimilarityMeasure(
        similar, centre, threshold, math.cos(math.acos(threshold) / 2)
    )


def similar_vectors(
    left: pa.Array, right: pa.Array, threshold: float, dtype: type
) -> np.ndarray:
    """Which pairs of two columns of equally long vectors reach the threshold."""
    rows, row_norms = _scale_vectors(RaggedArray.of_binary(left, dtype))
    columns, column_norms = _scale_vectors(RaggedArray.of_binary(right, dtype))
    return rows @ columns.T / np.outer(row_norms, column_norms) >= threshold


def mean_direction(packed: pa.Array, dtype: type) -> bytes:
    """The mean of equally long vectors, each taken at unit length."""
    matrix, norms = _scale_vectors(RaggedArray.of_binary(packed, dtype))
    return (matrix / norms[:, None]).mean(axis=0).astype(dtype).tobytes()


def _scale_vectors(vectors: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Equally long vectors and their norms, scaled by powers of two so that no square overflows."""
    matrix = vectors.values.reshape(len(vectors), -1).astype(np.float64, copy=False)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _serialize_embeddings(embeddings: pa.Array) -> pa.Array:
    """Each vector's bytes, or null if it has no direction."""
    vectors = RaggedArray.of_vectors(embeddings)
    broken = np.bincount(vectors.owners, ~np.isfinite(vectors.values), len(vectors))
    nonzero = np.bincount(vectors.owners, vectors.values != 0, len(vectors))
    return pc.if_else((broken == 0) & (nonzero > 0), vectors.to_binary(), None)
