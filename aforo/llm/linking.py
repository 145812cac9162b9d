"""Compute exact link counts and clusters from candidate buckets without materializing pairs.

Similarity joins assign each *item* to several buckets. This module handles the remaining steps:

1. Rows with identical content are deduplicated into one item, weighted by its ``copies``.
2. Buckets with the same minimum item are merged into a *candidate group* (column ``meeting``).
   Near-duplicates span many buckets but few groups, so their contents are shuffled about once.
3. A pair is assigned to the first group containing both items, so each link is counted only once.
4. In a large group, the items close to the centre form its *core*. By the triangle inequality
   they are all linked to each other, so their links are counted without pairwise comparison.
5. For all other pairs, a group is split into blocks of bounded size, and each pair of blocks is a
   *tile*. A task compares one tile at a time. No pair is skipped, regardless of group size.
6. For each item, a tile emits its link count and the minimum item it is connected to.

Exact duplicates and tight clusters of near-duplicates therefore take linear work. A group with
similarities near the threshold takes quadratic work, since exact counts require comparing every
pair; that work is distributed across all executors.
"""

from collections.abc import Callable
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from aforo.functions.columns import total
from aforo.llm.arrays import from_list_array, segment_ids
from aforo.llm.batches import Batches, map_batches, iter_sorted_groups
from aforo.operators.graph import connected_components
from aforo.operators.joins import hot_keys_from_counts, lookup_join, salted_join
from aforo.operators.sizing import shuffle_partitions
from aforo.sinks.scratch import discard, materialize

DIGEST_COLUMNS = ["digest_a", "digest_b"]
BLOCK_ITEMS = 256
# Prevents rounding errors from including an item that lies just outside a core.
SIMILARITY_TOLERANCE = 1e-9

_BLOCK_BYTES = 4 << 20
_TILE_KEY = ["meeting", "low", "high"]
_CORE_COLUMNS = ["item", "meeting", "copies"]
_TILES_PER_BATCH = 256
_TOKENS_PER_BATCH = 4096


class Similarity(Protocol):
    """Similarity criterion for linking two items. Contents are passed as an Arrow array."""

    def links(self, contents: pa.Array) -> np.ndarray:
        """Return the symmetric adjacency matrix of linked items."""

    def core(self, contents: pa.Array, examples: pa.Array) -> np.ndarray:
        """Identify items close enough to the centre of ``examples`` to guarantee pairwise links."""


def group_exact_duplicates(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return materialized *members*, one per ``id``, and *items*, one per non-null digest.

    ``rows`` must have ``id``, ``version``, and the content's ``DIGEST_COLUMNS`` and ``bytes``. For
    duplicate ids, the lowest version is kept. Each item is identified by its minimum id, and has
    all columns of that member plus the number of ``copies``.
    """
    members = materialize(
        rows.groupBy("id").agg(
            F.min("version").alias("version"),
            *(F.min_by(name, "version").alias(name) for name in DIGEST_COLUMNS),
        )
    )
    items = (
        members.dropna(subset=DIGEST_COLUMNS)
        .groupBy(*DIGEST_COLUMNS)
        .agg(
            F.min("id").alias("item"),
            F.min_by("version", "id").alias("version"),
            F.count("*").alias("copies"),
        )
    )
    return members, attach_content(items.drop(*DIGEST_COLUMNS), rows)


def attach_content(items: DataFrame, rows: DataFrame) -> DataFrame:
    """Join each item to its source row in ``rows``, deduplicating on the join keys."""
    join_keys = ["item", "version"]
    return items.join(rows.withColumnRenamed("id", "item"), join_keys).dropDuplicates(
        join_keys
    )


def drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Materialize the ``item``, ``bucket`` entries whose bucket has more than one entry.

    Adds the bucket's ``size`` and its minimum item as the candidate group id, ``meeting``.
    """
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("item").alias("meeting")
    )
    observation = Observation()
    shared_buckets = materialize(
        bucket_stats.observe(observation, total("size").alias("entries")).where(
            "size > 1"
        )
    )
    hot_keys = hot_keys_from_counts(
        shared_buckets.select("bucket", "size"), observation.get["entries"]
    )
    memberships = materialize(
        salted_join(entries, shared_buckets, ["bucket"], ["item"], hot_keys, "inner")
    )
    discard(shared_buckets)
    return memberships


def link_items(
    items: DataFrame,
    memberships: DataFrame,
    with_content: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return each linked ``item`` with its ``links``, weighted by copies, and cluster ``root``.

    ``memberships`` maps each ``item`` to its candidate groups (``meeting``). ``with_content`` adds
    the ``content`` column to a DataFrame of items.
    """
    group_ids = F.sort_array(F.collect_set("meeting")).alias("meetings")
    effective_bytes = F.greatest("bytes", F.lit(_BLOCK_BYTES // block_items)).cast(
        "long"
    )
    item_sizes = items.select("item", "version", "copies", "bytes")
    item_groups = memberships.groupBy("item").agg(group_ids).join(item_sizes, "item")
    candidates = materialize(
        with_content(
            item_groups.withColumns(
                {"load": effective_bytes, "first": F.col("meetings")[0]}
            )
        )
    )
    cores = _find_cores(candidates, similarity)
    group_members = (
        candidates.join(cores.selectExpr("item", "1 AS in_core"), "item", "left")
        .select("*", F.posexplode("meetings").alias("before", "meeting"))
        .withColumn("done", F.expr("slice(meetings, 1, greatest(before, in_core))"))
        .select("item", "copies", "load", "meeting", "done", "content")
    )
    block_plans = materialize(_plan_blocks(group_members))
    tile_links = _map_tiles(
        _assign_tiles(group_members, block_plans),
        partial(_report, similarity),
        ["item", "links", "root"],
    )
    partial_links = materialize(tile_links.union(_links_within_cores(cores)))
    discard(candidates, cores, block_plans)
    roots = connected_components(partial_links.select("item", "root")).toDF(
        "item", "root"
    )
    return (
        partial_links.groupBy("item")
        .agg(F.sum("links").alias("links"))
        .join(roots, "item", "left")
    )


def assign_clusters(
    members: DataFrame, items: DataFrame, linked_items: DataFrame
) -> DataFrame:
    """Return each member's ``id``, ``version``, ``n_links`` and ``class`` (lowest connected id)."""
    item_clusters = (
        items.join(linked_items, "item", "left")
        .selectExpr(
            *DIGEST_COLUMNS,
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(root, item) AS class",
        )
        .where("n_links > 0")
    )
    return lookup_join(members, item_clusters, DIGEST_COLUMNS, ["id"]).selectExpr(
        "id",
        "version",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(class, id) AS class",
    )


def pairwise_intersection_sizes(
    tokens: np.ndarray, set_ids: np.ndarray, sets: int
) -> np.ndarray:
    """Count the tokens shared by each pair of distinct sets. ``set_ids`` maps tokens to sets.

    Only tokens that occur in multiple sets, but not all, are included in the matrix products.
    """
    codes, _ = pd.factorize(tokens)
    frequencies = np.bincount(codes)
    intersection_sizes = np.full((sets, sets), np.count_nonzero(frequencies == sets))
    is_informative = (frequencies > 1) & (frequencies < sets)
    token_mask = is_informative[codes]
    columns = (np.cumsum(is_informative) - 1)[codes[token_mask]]
    set_ids = set_ids[token_mask]
    num_columns = np.count_nonzero(is_informative)
    for start in range(0, num_columns, _TOKENS_PER_BATCH):
        in_batch = (columns >= start) & (columns < start + _TOKENS_PER_BATCH)
        incidence = np.zeros(
            (sets, min(_TOKENS_PER_BATCH, num_columns - start)), np.float32
        )
        incidence[set_ids[in_batch], columns[in_batch] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(int)
    return intersection_sizes


def _find_cores(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Materialize ``item``, ``meeting`` and ``copies`` for items in the core of their first group.

    Only groups with multiple blocks are considered. The first block is replicated to each of the
    others so that all blocks measure distance from the same centre.
    """
    num_blocks = F.ceil(F.sum("load") / _BLOCK_BYTES).alias("blocks")
    large_groups = materialize(
        candidates.groupBy("first").agg(num_blocks).where("blocks > 1")
    )
    rows = (
        lookup_join(candidates, large_groups, ["first"], ["item"], "inner")
        .withColumn("block", F.expr("pmod(xxhash64(item), blocks)"))
        .withColumn(
            "high", F.expr("explode(sequence(block, if(block = 0, blocks - 1, block)))")
        )
        .selectExpr(
            "first AS meeting",
            "0L AS low",
            "high",
            "block",
            "item",
            "copies",
            "content",
        )
    )

    def select_core_items(tile: pa.RecordBatch) -> np.ndarray:
        examples = tile.filter(pc.equal(tile["block"], 0)).sort_by("item")["content"]
        block_rows = tile.filter(pc.equal(tile["block"], tile["high"]))
        in_core = (
            similarity.core(block_rows["content"], examples) if len(examples) else []
        )
        return np.stack([block_rows[name] for name in _CORE_COLUMNS])[:, in_core]

    cores = materialize(_map_tiles(rows, select_core_items, _CORE_COLUMNS))
    discard(large_groups)
    return cores


def _links_within_cores(cores: DataFrame) -> DataFrame:
    core_totals = cores.groupBy("meeting").agg(
        F.sum("copies").alias("members"), F.min("item").alias("root")
    )
    with_totals = lookup_join(cores, core_totals, ["meeting"], ["item"])
    return with_totals.selectExpr("item", "members - copies AS links", "root").where(
        "links > 0"
    )


def _plan_blocks(group_members: DataFrame) -> DataFrame:
    """Count each group's ``blocks``, of which the first ``fresh`` are compared with every block.

    The remaining blocks hold the largest subgroup (``party``) whose internal pairs are already
    covered (``done``) by an earlier group or this group's core; ``settled`` is that subgroup's id.
    Groups consisting of a single such subgroup are dropped.
    """
    subgroups = group_members.groupBy("meeting", F.get("done", 0).alias("party")).agg(
        F.sum("load").alias("load")
    )
    return (
        subgroups.groupBy("meeting")
        .agg(
            F.sum("load").alias("load"),
            F.expr(
                "max(struct(load, party)) FILTER (WHERE party IS NOT NULL) AS largest"
            ),
        )
        .where("largest IS NULL OR largest.load < load")
        .withColumn(
            "settled", F.expr(f"if(load > {_BLOCK_BYTES}, largest.party, NULL)")
        )
        .withColumn("resting", F.expr("if(settled IS NULL, 0, largest.load)"))
        .withColumn("fresh", F.expr(f"ceil((load - resting) / {_BLOCK_BYTES})"))
        .withColumn("blocks", F.expr(f"fresh + ceil(resting / {_BLOCK_BYTES})"))
        .select("meeting", "settled", "fresh", "blocks")
    )


def _assign_tiles(group_members: DataFrame, block_plans: DataFrame) -> DataFrame:
    """Assign items to blocks and explode to one row per item and tile."""
    is_covered = "get(done, 0) = settled"
    item_hash = "xxhash64(item, meeting)"
    block_expr = f"if({is_covered}, fresh + pmod({item_hash}, blocks - fresh), pmod({item_hash}, fresh))"
    return (
        lookup_join(group_members, block_plans, ["meeting"], ["item"], "inner")
        .withColumn("block", F.expr(block_expr))
        .withColumn(
            "other",
            F.expr(f"explode(sequence(0L, if({is_covered}, fresh, blocks) - 1))"),
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*_TILE_KEY, "block", "item", "copies", "done", "content")
    )


def _map_tiles(
    rows: DataFrame, tile_fn: Callable[[pa.RecordBatch], np.ndarray], columns: list[str]
) -> DataFrame:
    """Apply ``tile_fn`` to each tile. It must return one integer row for each of ``columns``."""

    def process_partition(batches: Batches) -> Batches:
        tiles = groupby(iter_sorted_groups(batches, _TILE_KEY), itemgetter(0))
        results = (
            tile_fn(pa.concat_batches([part for _, part in parts]))
            for _, parts in tiles
        )
        for chunk in batched(results, _TILES_PER_BATCH):
            yield pa.record_batch(list(np.concatenate(chunk, axis=1)), columns)

    # Distribute a group's tiles round-robin; hash partitioning would put several in the same task.
    num_partitions = shuffle_partitions(rows)
    partition_id = F.expr(
        f"int(pmod(hash(meeting) + high * (high + 1) DIV 2 + low, {num_partitions}))"
    )
    partitioned = rows.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions(*_TILE_KEY)
    return map_batches(
        partitioned, process_partition, ", ".join(f"{name} long" for name in columns)
    )


def _report(similarity: Similarity, tile: pa.RecordBatch) -> np.ndarray:
    """Return stacked rows of a tile's linked items, link counts and minimum connected items."""
    item_ids, copies, block_ids = (
        tile[name].to_numpy() for name in ("item", "copies", "block")
    )
    side_ids = item_ids if tile["low"][0] == tile["high"][0] else block_ids
    adjacency = similarity.links(tile["content"]) & (side_ids[:, None] != side_ids)
    covered_groups, offsets = from_list_array(tile["done"])
    if len(covered_groups):
        adjacency &= (
            pairwise_intersection_sizes(
                covered_groups, segment_ids(offsets), len(item_ids)
            )
            == 0
        )

    roots, previous_roots = item_ids, None
    while not np.array_equal(roots, previous_roots):
        roots, previous_roots = (
            np.where(adjacency, roots, roots[:, None]).min(axis=1),
            roots,
        )
    link_counts = adjacency @ copies
    return np.stack([item_ids, link_counts, roots])[:, link_counts > 0]
