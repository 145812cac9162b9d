"""Near-duplicate embedding detection using E8 lattice hashing and exact cosine verification.

Candidate generation shuffles only ids and bucket hashes. Each vector is then sent only to the few
candidate groups in which it has other vectors to be compared against.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.llm import linking
from aforo.llm.arrays import to_list_array, from_list_array
from aforo.llm.batches import add_columns, quoted_col
from aforo.llm.lattice import LatticeHash
from aforo.llm.tables import read_corpus_table
from aforo.sinks.scratch import discard, materialize

_VECTORS_PER_BATCH = 512
_VALID_VECTOR_SQL = """
    label IS NOT NULL AND exists(content, x -> x != 0)
    AND forall(content, x -> abs(x) < double('infinity'))
"""


@dataclass(frozen=True)
class CosineSimilarity:
    """Exact cosine similarity between vectors tagged with a ``kind`` (hash of label and dimension).

    Vectors of different kinds share a group only on a bucket hash collision, and are never linked.
    """

    threshold: float

    def links(self, vectors: pa.StructArray) -> np.ndarray:
        adjacency = np.zeros((len(vectors), len(vectors)), bool)
        for _, indices, unit_vectors in self._by_kind(vectors):
            adjacency[np.ix_(indices, indices)] = (
                unit_vectors @ unit_vectors.T >= self.threshold
            )
        return adjacency & adjacency.T

    def core(self, vectors: pa.StructArray, samples: pa.StructArray) -> np.ndarray:
        """Return a mask of vectors within half the threshold angle of the mean sample direction."""
        sample_kind, _, sample_vectors = next(self._by_kind(samples))
        direction = sample_vectors.sum(axis=0)
        min_dot = (
            ((1 + self.threshold) / 2) ** 0.5 + linking.SIMILARITY_TOLERANCE
        ) * np.linalg.norm(direction)
        is_core = np.zeros(len(vectors), bool)
        for kind, indices, unit_vectors in self._by_kind(vectors):
            is_core[indices] = (
                kind == sample_kind and unit_vectors @ direction > min_dot
            )
        return is_core

    @staticmethod
    def _by_kind(
        vectors: pa.StructArray,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        kinds, embeddings = vectors.flatten()
        kinds, (values, offsets) = kinds.to_numpy(), from_list_array(embeddings)
        for kind in np.unique(kinds):
            indices = np.flatnonzero(kinds == kind)
            yield kind, indices, _normalize_vectors(values, offsets, indices)


def cluster_by_cosine(
    vectors: DataFrame,
    hashing: LatticeHash = LatticeHash(),
    vector_col: str = "embedding",
    key_col: str = "vec_id",
    label: str | None = "label",
    block_items: int = linking.BLOCK_ITEMS,
) -> DataFrame:
    """Cluster vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each.

    Vectors with the same dimension and ``label`` (ignored if None) are linked when hashing selects
    them as candidates and their double-precision cosine similarity meets the threshold. ``n_links``
    counts the other directly linked vectors, ``component_id`` is the smallest id in the connected
    component, and ``kept`` flags the vector with that id.

    A vector is never linked if it is null, empty or all zeros, contains a null or non-finite value,
    or has a null label. Rows are deduplicated on the integer ``key_col``, using the vector hash as
    a tiebreaker, and rows with a null key are dropped. Other columns are ignored.
    """
    keyed_df = (
        vectors.select(
            quoted_col(key_col).cast("long").alias("id"),
            (F.lit(0) if label is None else quoted_col(label)).alias("label"),
            quoted_col(vector_col).cast("array<double>").alias("content"),
        )
        .filter("id IS NOT NULL")
        .withColumn(
            "version",
            F.expr(f"xxhash64(({_VALID_VECTOR_SQL}) IS TRUE, label, content)"),
        )
    )
    digests = {
        name: F.when(
            F.expr(_VALID_VECTOR_SQL), F.xxhash64(F.lit(name), "label", "content")
        )
        for name in linking.DIGEST_COLUMNS
    }
    members_df, items_df = linking.group_exact_duplicates(
        keyed_df.withColumns({**digests, "bytes": 8 * F.size("content")})
    )
    compute_cells = partial(_cells, hashing, hashing.tables())
    items_df = materialize(
        add_columns(
            items_df,
            F.col("content"),
            "cells array<long>",
            compute_cells,
            drop=["content"],
        )
    )
    entries_df = items_df.select("item", "label", F.explode("cells").alias("cell"))
    assignments_df = linking.drop_singleton_buckets(
        entries_df.selectExpr("item", "xxhash64(cell, label) AS bucket")
    )
    content_df = keyed_df.selectExpr(
        "id",
        "version",
        "struct(xxhash64(label, size(content)) AS kind, content) AS content",
    )
    links = linking.link_items(
        items_df,
        assignments_df,
        partial(linking.attach_content, rows=content_df),
        CosineSimilarity(hashing.threshold),
        block_items,
    )
    discard(assignments_df)
    return linking.assign_clusters(members_df, items_df, links).selectExpr(
        "id AS vec_id", "n_links", "class AS component_id", "id = class AS kept"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings table within each label, using a cosine threshold of 0.98."""
    return cluster_by_cosine(read_corpus_table(spark, data_dir, "embeddings"))


def _normalize_vectors(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Return the vectors at ``indices`` as L2-normalized rows. All must have the same dimension."""
    matrix = values[
        offsets[indices, None]
        + np.arange(offsets[indices[0] + 1] - offsets[indices[0]])
    ]
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    scaled = np.ldexp(matrix, -exponents)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cells(hashing: LatticeHash, tables: int, vectors: pa.Array) -> list[pa.Array]:
    values, offsets = from_list_array(vectors)
    dims = np.diff(offsets)
    cells = np.empty((len(dims), tables * (1 + hashing.probes)), np.uint64)
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        for batch_indices in np.split(
            indices, range(_VECTORS_PER_BATCH, len(indices), _VECTORS_PER_BATCH)
        ):
            cells[batch_indices] = hashing.buckets(
                _normalize_vectors(values, offsets, batch_indices), tables
            )
    return [
        to_list_array(
            cells.view(np.int64).ravel(), np.arange(len(offsets)) * cells.shape[1]
        )
    ]
