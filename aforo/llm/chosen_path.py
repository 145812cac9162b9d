"""Jaccard self-join on word shingles using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

Each set is represented by a MinHash sketch. A run starts with all sets in one bucket and splits it
recursively: each bucket samples an average of ``1 / threshold`` sketch positions, and sets with the
same token at a sampled position go to the same child bucket. A pair at the threshold therefore
keeps one common path on average, while less similar pairs are quickly separated. Small buckets and
buckets of highly similar sets are compared by brute force on the full sets, so there are no false
positives. Runs are repeated until a pair at the threshold is found with the target recall.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.llm import linking
from aforo.llm.arrays import (
    Words,
    to_binary_array,
    to_list_array,
    distinct_per_segment,
    from_binary_array,
    hash_seeds,
    mix64,
    segment_ids,
    segment_sums,
)
from aforo.llm.batches import add_columns, quoted_col, unique_column_name
from aforo.llm.tables import document_identity, select_keyed_texts, read_corpus_table
from aforo.operators.joins import lookup_join
from aforo.sinks.scratch import discard, materialize, materialize_with_metrics

_LEVELS_PER_PASS = 3
_DENSE_THRESHOLD_RATIO = 0.9
_SAMPLING_RESOLUTION = 1 << 20


@dataclass(frozen=True)
class ChosenPathConfig:
    """Configuration for the Chosen Path similarity join.

    Texts are linked if their sets of lowercased ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. Buckets with at most ``small_bucket`` sets are not split
    further, and all splitting stops after ``passes`` passes of three levels each. ``recall`` holds
    in the worst case: a pair exactly at the threshold whose buckets stay large in every pass.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    small_bucket: int = 64
    passes: int = 3
    sketch_size: int = 128
    block_items: int = linking.BLOCK_ITEMS
    seed: int = 0

    def __post_init__(self) -> None:
        disjoint_prob = (1 - self.threshold) ** self.sketch_size
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 - disjoint_prob):
            raise ValueError(
                f"Cannot reach a recall of {self.recall} at {self.threshold}"
            )

    def runs(self) -> int:
        """Return the number of runs needed to reach the target recall.

        A pair's common paths form a branching process whose extinction probability depends on the
        fraction of matching sketch positions. The number of matches is binomially distributed.
        """
        size, (extra_branch_prob, min_branches) = self.sketch_size, math.modf(
            1 / self.threshold
        )
        match_fractions = np.arange(size + 1) / size
        miss_probs = reduce(
            np.convolve, [[1 - self.threshold, self.threshold]] * size, np.ones(1)
        )
        extinction_probs = np.zeros(size + 1)
        for _ in range(self.passes * _LEVELS_PER_PASS):
            fail_probs = 1 - match_fractions * (1 - extinction_probs)
            extinction_probs = fail_probs**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * fail_probs
            )
        n_runs = 0
        while miss_probs.sum() > 1 - self.recall:
            miss_probs = miss_probs * extinction_probs
            n_runs = n_runs + 1
        return n_runs

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        shingles = Words(pc.utf8_lower(texts)).shingles(self.shingle_words)
        tokens, _, offsets = distinct_per_segment(*shingles)
        return tokens, offsets


@dataclass(frozen=True)
class JaccardSimilarity:
    """Exact Jaccard similarity between sets of 64-bit tokens serialized as bytes."""

    threshold: float

    def links(self, sets: pa.Array) -> np.ndarray:
        tokens, offsets = from_binary_array(sets, np.uint64)
        sizes = np.diff(offsets)
        overlaps = linking.pairwise_intersection_sizes(
            tokens, segment_ids(offsets), len(sizes)
        )
        return overlaps / (sizes[:, None] + sizes - overlaps) >= self.threshold

    def core(self, sets: pa.Array, samples: pa.Array) -> np.ndarray:
        """Return a mask of the sets close enough to the centroid to all be linked to each other.

        The centroid contains the tokens found in a majority of ``samples``. The intersection of two
        sets includes every centroid token that neither is missing, and their union adds only their
        extra tokens. They are therefore linked if each uses less than half the threshold's slack.
        """
        sample_tokens, counts = np.unique(
            from_binary_array(samples, np.uint64)[0], return_counts=True
        )
        centroid = sample_tokens[2 * counts > len(samples)]
        tokens, offsets = from_binary_array(sets, np.uint64)
        overlaps = segment_sums(np.isin(tokens, centroid), offsets, int)
        n_missing = len(centroid) - overlaps
        n_extra = np.diff(offsets) - overlaps
        slack = (1 - self.threshold - linking.SIMILARITY_TOLERANCE) * len(centroid)
        return n_missing + self.threshold * n_extra < slack / 2


def cluster_by_jaccard(
    docs_df: DataFrame,
    join: ChosenPathConfig = ChosenPathConfig(),
    text_col: str = "text",
    key_col: str = "doc_id",
) -> DataFrame:
    """Cluster documents, returning ``doc_id``, ``class_id``, ``n_links`` and ``kept`` for each.

    ``n_links`` counts the other documents directly linked to it, including exact duplicates.
    ``class_id`` is the smallest id in its connected component, and ``kept`` flags the document
    with that id.

    A text shorter than one shingle is treated as a single shingle. Null, empty and blank texts have
    no shingles and are never linked. Long texts are not truncated. Rows are deduplicated on the
    integer ``key_col``, using the text hash as a tiebreaker, and rows with a null key are dropped.
    Other columns are ignored.
    """
    return _cluster_documents(docs_df, join, text_col, key_col).selectExpr(
        "id AS doc_id", "class AS class_id", "n_links", "id = class AS kept"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    join: ChosenPathConfig = ChosenPathConfig(),
    text_col: str = "text",
    key_col: str = "doc_id",
) -> DataFrame:
    """Return the row with the smallest key in each ``cluster_by_jaccard`` cluster, unchanged.

    Rows with a null key are excluded from the join and are always retained.
    """
    join_keys = [unique_column_name(docs_df, name) for name in ("id", "version")]
    canonical_df = (
        _cluster_documents(docs_df, join, text_col, key_col)
        .filter("id = class")
        .select("id", "version")
    )
    keyed_df = docs_df.withColumns(
        dict(zip(join_keys, document_identity(text_col, key_col)))
    )
    deduped_df = keyed_df.join(
        canonical_df.toDF(*join_keys), join_keys, "left_semi"
    ).dropDuplicates(join_keys)
    return deduped_df.drop(*join_keys).union(
        docs_df.filter(quoted_col(key_col).isNull())
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the documents table using five-word shingles and a Jaccard threshold of 0.8."""
    return cluster_by_jaccard(read_corpus_table(spark, data_dir, "documents"))


def _cluster_documents(
    docs_df: DataFrame, join: ChosenPathConfig, text_col: str, key_col: str
) -> DataFrame:
    keyed_df = select_keyed_texts(docs_df, text_col, key_col).filter("id IS NOT NULL")
    signature_ddl = "digest_a long, digest_b long, bytes long, sketch array<short>"
    signatures_df = materialize(
        add_columns(
            keyed_df,
            F.col("text"),
            signature_ddl,
            partial(_compute_set_signatures, join),
            ["text"],
        )
    )
    members_df, items_df = linking.group_exact_duplicates(signatures_df)
    items_df = materialize(items_df)
    discard(signatures_df)

    def attach_shingle_sets(candidates_df: DataFrame) -> DataFrame:
        return add_columns(
            linking.attach_content(candidates_df, keyed_df),
            F.col("text"),
            "content binary",
            lambda texts: [to_binary_array(*join.sets(texts))],
            ["text"],
        )

    assignments_df, scratch_dfs = _split_recursively(
        items_df.select("item", "sketch"), join
    )
    links = linking.link_items(
        items_df,
        assignments_df,
        attach_shingle_sets,
        JaccardSimilarity(join.threshold),
        join.block_items,
    )
    discard(*scratch_dfs)
    return linking.assign_clusters(members_df, items_df, links)


def _compute_set_signatures(
    join: ChosenPathConfig, texts: pa.Array
) -> list[pa.Array | np.ndarray]:
    """Compute each shingle set's 128-bit digest (null if empty), byte size and MinHash sketch."""
    tokens, offsets = join.sets(texts)
    sizes = np.diff(offsets)
    digests = (
        segment_sums(hashes, offsets).view(np.int64)
        for hashes in (tokens, mix64(tokens))
    )

    non_empty = np.flatnonzero(sizes)
    low = tokens.astype(np.uint32)
    high = (tokens >> 32).astype(np.uint32)
    min_hashes = np.zeros((len(sizes), join.sketch_size), np.uint64)
    multipliers = hash_seeds(join.sketch_size, join.seed).astype(np.uint32) | 1
    for position, multiplier in enumerate(multipliers):
        min_hashes[non_empty, position] = np.minimum.reduceat(
            low * multiplier + high, offsets[non_empty]
        )
    sketches = to_list_array(
        mix64(min_hashes).astype(np.int16).ravel(),
        np.arange(len(offsets)) * len(multipliers),
    )
    return [
        *(pa.array(digest, mask=sizes == 0) for digest in digests),
        sizes * 8,
        sketches,
    ]


def _split_recursively(
    sketches_df: DataFrame, join: ChosenPathConfig
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the final candidate group assignments of all runs and the scratch tables backing them.

    All runs share the same passes. Only sets in large, non-dense buckets continue to the next pass.
    """
    root_buckets = hash_seeds(join.runs(), join.seed).view(np.int64).tolist()
    paths_df = sketches_df.withColumn("buckets", F.lit(root_buckets))
    assignment_dfs, scratch_dfs = [], []
    for passes_left in reversed(range(join.passes)):
        entries_df = paths_df.select(
            "item", "sketch", F.explode("buckets").alias("bucket")
        )
        for _ in range(_LEVELS_PER_PASS):
            entries_df = _split_buckets(entries_df, join)
        candidates_df = linking.drop_singleton_buckets(
            entries_df.select("item", "bucket")
        )
        is_oversized = (F.col("size") > join.small_bucket) & F.lit(passes_left > 0)
        oversized_df, metrics = materialize_with_metrics(
            candidates_df.filter(is_oversized)
            .groupBy("item", "meeting")
            .agg(F.collect_list("bucket").alias("buckets"))
            .join(sketches_df, "item"),
            sets=F.count("*"),
        )
        assignment_dfs.append(candidates_df.filter(~is_oversized))
        scratch_dfs += [candidates_df, oversized_df]
        if not metrics["sets"]:
            break
        scratch_dfs.append(dense_df := _find_dense_buckets(oversized_df, join))
        flagged_df = lookup_join(oversized_df, dense_df, ["meeting"], ["item"])
        assignment_dfs.append(flagged_df.filter("dense"))
        paths_df = flagged_df.filter("dense IS NULL")
        sketches_df = paths_df.select("item", "sketch").dropDuplicates(["item"])
    return (
        reduce(
            DataFrame.union, (df.select("item", "meeting") for df in assignment_dfs)
        ),
        scratch_dfs,
    )


def _find_dense_buckets(oversized_df: DataFrame, join: ChosenPathConfig) -> DataFrame:
    """Materialize the candidate groups whose mean similarity is near or above the threshold.

    Splitting such a group (a ``meeting``) would multiply its paths faster than it separates its
    sets. Similarity is estimated by comparing each sketch with that of the group's smallest item.
    """
    pivots_df = oversized_df.filter("item = meeting").selectExpr(
        "meeting", "sketch AS pivot"
    )
    n_matches = F.expr(
        "size(filter(zip_with(sketch, pivot, (a, b) -> a = b), same -> same))"
    )
    return materialize(
        lookup_join(oversized_df, pivots_df, ["meeting"], ["item"])
        .groupBy("meeting")
        .agg((F.avg(n_matches) / join.sketch_size).alias("similarity"))
        .filter(F.col("similarity") >= _DENSE_THRESHOLD_RATIO * join.threshold)
        .selectExpr("meeting", "true AS dense")
    )


def _split_buckets(entries_df: DataFrame, join: ChosenPathConfig) -> DataFrame:
    """Split each bucket one level, grouping its sets by the token at each sampled sketch position."""
    extra_branch_prob, min_branches = math.modf(1 / join.threshold)
    branch_count_sql = f"{int(min_branches)} + int(pmod(xxhash64(bucket), {_SAMPLING_RESOLUTION}) < {round(extra_branch_prob * _SAMPLING_RESOLUTION)})"
    token_sql = f"sketch[int(pmod(xxhash64(bucket, branch), {join.sketch_size}))]"
    branches_df = entries_df.withColumn(
        "branch", F.expr(f"explode(sequence(1, {branch_count_sql}))")
    )
    return branches_df.selectExpr(
        "item", "sketch", f"xxhash64(bucket, branch, {token_sql}) AS bucket"
    )
