"""Connected components, chain resolution and PageRank implemented as iterative joins.

Each pass is materialized to shared storage to truncate its lineage and survive executor loss.
Loops run until convergence, never for a fixed number of passes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aforo.functions.columns import total
from aforo.operators.joins import find_hot_keys, lookup_join, salted_join
from aforo.sinks.scratch import (
    discard,
    materialize,
    materialize_all,
    materialize_with_metrics,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column ``edges`` to its component's smallest node, ``root``.

    Roots themselves are omitted. Uses the alternating large-star/small-star contraction of
    Kiveris et al. (2014): the edge count never grows, and a chain of any length contracts to a
    star in a logarithmic number of passes.
    """
    endpoint_cols = edges.columns
    stars = materialize(
        edges.select(
            F.greatest(*endpoint_cols).alias("node"),
            F.least(*endpoint_cols).alias("root"),
        )
        .filter("node != root")
        .distinct()
    )
    while not _is_star_forest(stars):
        previous = stars
        stars = materialize(_contract(stars))
        discard(previous)
    return stars


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("posexplode(array(root, node)) AS (points, end)")
    flagged = endpoints.groupBy("end").agg(
        F.expr("max(points) = 1 AND count(*) > 1 AS tangled")
    )
    return not flagged.filter("tangled").count()


def _contract(edges: DataFrame) -> DataFrame:
    """Run one contraction pass. Input and output edges go from ``node`` to a smaller ``root``."""

    def with_min_neighbor(df: DataFrame, join_key: str) -> DataFrame:
        min_neighbors = df.groupBy("node").agg(F.min("root")).toDF(join_key, "smallest")
        hot_keys = find_hot_keys(edges, [join_key])
        return salted_join(
            df, min_neighbors, [join_key], ["node", "root"], hot_keys, "left"
        )

    large_star = with_min_neighbor(edges, "root").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )
    small_star = with_min_neighbor(large_star, "node").selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )
    return small_star.distinct()


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow ``next`` from each ``node``, returning the ``last`` node and the number of ``hops``.

    ``edges`` must have a row for every node, with a null ``next`` at the end of each chain. Pointer
    jumping doubles the distance covered on each pass. Raises ``ValueError`` on a cycle.
    """
    paths = edges.selectExpr(
        "node",
        "coalesce(next, node) AS last",
        "if(next IS NULL, 0, 1) AS hops",
        "next IS NULL AS ended",
    )
    previous, num_unresolved = paths, None
    while True:
        paths, metrics = materialize_with_metrics(
            paths, unfinished=F.count_if(~F.col("ended"))
        )
        discard(previous)
        previous = paths
        if not metrics["unfinished"]:
            return paths.drop("ended")
        if metrics["unfinished"] == num_unresolved:
            raise ValueError(f"{num_unresolved} chains run in a cycle")
        num_unresolved = metrics["unfinished"]
        successors = paths.toDF("last", "further", "more_hops", "ends")
        extended = lookup_join(
            paths.filter("NOT ended"), successors, ["last"], ["node"], "inner"
        )
        paths = paths.filter("ended").union(
            extended.selectExpr("node", "further", "hops + more_hops", "ends")
        )


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    steps_per_pass: int = 6,
) -> DataFrame:
    """Compute the PageRank ``score`` per ``node`` from ``source``, ``target``, ``weight`` edges.

    A zero-weight edge only declares its nodes. A dangling node (no outgoing weight) distributes its
    score to all nodes, which is equivalent to dropping that score and normalizing to 1 at the end.

    Each pass runs ``steps_per_pass`` iterations in one query, reusing one shuffle of the edges.
    The unnormalized scores increase monotonically, so the change in their sum bounds the remaining
    error.
    """
    weighted = edges.filter("weight > 0")
    out_weights = weighted.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transition_prob = (damping * F.col("weight") / F.col("outgoing")).alias("share")
    nodes = edges.select(
        F.explode(F.array("source", "target")).alias("source")
    ).distinct()
    transitions, base_scores = materialize_all(
        lookup_join(weighted, out_weights, ["source"], ["target"]).select(
            "source", "target", transition_prob
        ),
        nodes.withColumn("score", F.lit(1.0)),
    )
    hot_keys = find_hot_keys(transitions, ["source"])
    decay = damping**steps_per_pass
    scores = base_scores
    checkpoints = []
    score_sum = 0.0
    while True:
        for _ in range(steps_per_pass):
            joined = salted_join(
                transitions, scores, ["source"], ["target"], hot_keys, "inner"
            )
            contributions = base_scores.union(
                joined.selectExpr("target", "share * score")
            )
            scores = contributions.groupBy("source").agg(F.sum("score").alias("score"))
        scores, metrics = materialize_with_metrics(scores, score=total("score"))
        discard(*checkpoints)
        checkpoints = [scores]
        delta = metrics["score"] - score_sum
        score_sum = metrics["score"]
        if delta * decay / (1 - decay) <= tolerance * score_sum:
            discard(transitions, base_scores)
            return scores.select("source", F.col("score") / (score_sum or 1.0)).toDF(
                "node", "score"
            )
