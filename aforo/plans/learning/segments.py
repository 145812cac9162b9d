"""Cluster sites by their mix of service groups."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aforo.operators.joins import lookup_join
from aforo.operators.ordering import add_row_numbers
from aforo.operators.sizing import materialize_if_large
from aforo.plans.reports.series import get_latest_reports
from aforo.schemas import CAPACITY
from aforo.sinks.scratch import checkpoint, materialize, materialize_with_metrics
from aforo.sources.tables import read_table


def _build_site_profiles(latest_reports: DataFrame) -> DataFrame:
    """Return one row per site and offered service group, with its ``share`` of the site's units."""
    offered = latest_reports.filter("cantidad > 0")
    group_totals = offered.groupBy("sede", "grupo").agg(
        F.sum("cantidad").alias("units")
    )
    site_totals = group_totals.groupBy("sede").agg(F.sum("units").alias("unidades"))
    return group_totals.join(site_totals, "sede").withColumn(
        "share", F.expr("units / unidades")
    )


def _build_feature_vectors(profiles: DataFrame) -> DataFrame:
    """Encode each site's profile as a sparse ``features`` vector with one dimension per group."""
    group_names = (
        profiles.select("grupo").distinct().withColumn("order", F.xxhash64("grupo"))
    )
    group_indices, metrics = materialize_with_metrics(
        add_row_numbers(group_names, "order", "dimension", 0), n=F.count("*")
    )
    entries = F.sort_array(F.collect_list(F.struct("dimension", "share"))).alias(
        "entries"
    )
    # Spark SQL has no sparse vector constructor, but from_json can parse a serialized VectorUDT.
    vector_struct = F.expr(
        f"named_struct('features', named_struct('type', 0, 'size', {metrics['n']}, "
        "'indices', entries.dimension, 'values', entries.share))"
    )
    parsed = F.from_json(
        F.to_json(vector_struct), StructType().add("features", VectorUDT())
    )
    site_entries = (
        lookup_join(profiles, group_indices, ["grupo"], ["sede"])
        .groupBy("sede")
        .agg(entries)
    )
    return site_entries.select("sede", parsed["features"].alias("features"))


def _cluster_profiles(profiles: DataFrame, k: int) -> DataFrame:
    """Assign each site to a cluster (``segmento``) using k-means."""
    if profiles.isEmpty():
        return profiles.select("sede", F.lit(0).alias("segmento"))
    vectors = checkpoint(_build_feature_vectors(profiles))
    # The block solver fails when there are fewer distinct profiles than clusters.
    kmeans = KMeans(k=k, seed=1, tol=1e-3, solver="row", predictionCol="segmento")
    return kmeans.fit(vectors).transform(vectors).drop("features")


def segment_sites(latest_reports: DataFrame, k: int) -> DataFrame:
    """Cluster sites and compute each site's exact distance to its centroid across all groups.

    A group missing from a site contributes the square of the centroid's share. The squared distance
    is therefore the centroid's squared norm, adjusted for the groups that the site offers.
    """
    profiles = materialize(_build_site_profiles(latest_reports))
    clustered = materialize(profiles.join(_cluster_profiles(profiles, k), "sede"))
    share_sums = materialize_if_large(
        clustered.groupBy("segmento", "grupo").agg(F.sum("share").alias("shares"))
    )
    # Each site's shares sum to 1, so a cluster's shares sum to its site count.
    cluster_stats = share_sums.groupBy("segmento").agg(
        F.expr("round(sum(shares)) AS sites"), F.expr("sum(shares * shares) AS squares")
    )
    squared_distance = (
        "max(squares / sites / sites) + sum(share * (share - 2 * shares / sites))"
    )
    return (
        lookup_join(
            clustered,
            share_sums.join(cluster_stats, "segmento"),
            ["segmento", "grupo"],
            ["sede"],
        )
        .groupBy("sede", "unidades", "segmento")
        .agg(F.expr(f"sqrt(greatest({squared_distance}, 0)) AS distancia"))
    )


def site_segments(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Cluster sites by service group mix and report each site's distance to its centroid.

    Features are each group's share of the site's units, so they are independent of site size.
    ``distancia`` is the Euclidean distance to the centroid of the site's ``segmento``.
    """
    return segment_sites(
        get_latest_reports(read_table(spark, data_dir, CAPACITY), ()), k
    )
