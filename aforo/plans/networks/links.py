"""Link providers by shared contacts or site transfers, and municipalities by head offices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aforo.functions.codes import padded_municipality
from aforo.functions.text import extract_digits, strip_text
from aforo.operators.dedup import first_per_key
from aforo.operators.graph import connected_components, resolve_chains, page_rank
from aforo.operators.joins import lookup_join
from aforo.period import AS_OF
from aforo.plans.history.snapshots import union_snapshots, with_next_snapshot
from aforo.plans.model.dimensions import NIT, sites
from aforo.schemas import EXTRACTS, REGISTRY
from aforo.sinks.scratch import checkpoint, materialize
from aforo.sources.tables import read_table, read_tables

_MIN_PHONE_DIGITS = 7


def build_contact_networks(registry: DataFrame) -> DataFrame:
    """Find connected components of providers that share an email or phone number.

    Placeholders such as 'no tiene' or '0' are ignored. Providers sharing a contact are linked to
    the smallest NIT among them rather than pairwise, so n providers produce n - 1 edges.
    """
    records = registry.filter("numeroidentificacion != ''").select(
        F.col("numeroidentificacion").alias(NIT),
        F.lower(strip_text("email_prestador")).alias("email"),
        extract_digits("telefonoprestador").alias("phone"),
    )
    email = F.when(F.col("email").contains("@"), F.col("email"))
    phone = F.when(F.length("phone") >= _MIN_PHONE_DIGITS, F.col("phone"))
    contacts = (
        records.select(NIT, F.explode(F.array(email, phone)).alias("contact"))
        .dropna()
        .distinct()
    )
    contact_stats = contacts.groupBy("contact").agg(
        F.min(NIT).alias("anchor"), F.count("*").alias("users")
    )
    edges = lookup_join(
        contacts, contact_stats.filter("users > 1"), ["contact"], [NIT], "inner"
    )

    components = connected_components(edges.select(NIT, "anchor")).toDF(NIT, "red")
    component_sizes = components.groupBy("red").agg(
        (F.count("*") + 1).alias("miembros")
    )
    members = records.select(NIT).distinct().join(components, NIT, "left")
    labelled = members.withColumn("red", F.coalesce("red", NIT))
    return lookup_join(labelled, component_sizes, ["red"], [NIT]).fillna(
        1, ["miembros"]
    )


def find_nit_successors(
    extracts: DataFrame, registry: DataFrame, as_of: date
) -> DataFrame:
    """Map each retired NIT to the NIT that holds most of its last sites in the next snapshot.

    A successor is always last seen later than its predecessor, so the chains are acyclic.
    """
    snapshots = union_snapshots(extracts, registry, as_of)
    site_owners = sites(
        snapshots, ["numeroidentificacion"], EXTRACTS.key, ["extract_date"]
    )
    site_owners = site_owners.withColumnRenamed("numeroidentificacion", "node").filter(
        "node IS NOT NULL"
    )
    site_window = Window.partitionBy("sede").orderBy("extract_date")
    in_next_snapshot = F.lead("extract_date").over(site_window) == F.col("next_date")
    transfers = (
        with_next_snapshot(site_owners, extracts, as_of)
        .withColumn("next", F.when(in_next_snapshot, F.lead("node").over(site_window)))
        .groupBy("node", "extract_date", "next")
        .agg((-F.count("next")).alias("most_sites_first"))
        .withColumn("latest_first", -F.unix_date("extract_date"))
    )
    edges = materialize(
        first_per_key(transfers, ["node"], "latest_first", "most_sites_first", "next")
    )

    is_active = F.col("extract_date") == as_of
    retired = edges.filter(~is_active).join(resolve_chains(edges), "node")
    nit_status = edges.select(F.col("node").alias("last"), is_active.alias("vigente"))
    return lookup_join(retired, nit_status, ["last"], ["node"]).selectExpr(
        f"node AS {NIT}",
        "extract_date AS ultimo_extracto",
        "next AS sucesor",
        "last AS nit_final",
        "hops AS saltos",
        "vigente",
    )


def compute_hub_rank(registry: DataFrame) -> DataFrame:
    """Run PageRank on edges from each site's municipality to its head office's municipality.

    Edges are weighted by site count, and self-loops have zero weight.
    """
    site_locations = registry.select(
        "codigohabilitacionsede",
        padded_municipality("municipiosede").alias("source"),
        padded_municipality("municipio_prestador").alias("target"),
    )
    edges = checkpoint(
        site_locations.dropna()
        .distinct()
        .groupBy("source", "target")
        .agg(F.expr("count_if(source != target) AS weight"))
    )
    in_degrees = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("sites")
    )
    return (
        page_rank(edges)
        .join(in_degrees, "node", "left")
        .selectExpr(
            "node AS municipio_codigo",
            "coalesce(sites, 0) AS sedes_externas",
            "score AS puntaje",
        )
    )


def provider_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group providers that share a head-office email or phone, directly or transitively.

    Such providers are likely under common management. The network id (``red``) is its smallest tax
    id; an isolated provider forms a single-member network.
    """
    return build_contact_networks(read_table(spark, data_dir, REGISTRY))


def provider_succession(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Resolve each retired tax id to its final successor by following site transfers.

    ``sucesor`` took over most of its sites, and ``nit_final`` ends the chain after ``saltos``
    hops. ``vigente`` indicates whether ``nit_final`` holds a site on ``as_of``.
    """
    return find_nit_successors(*read_tables(spark, data_dir, EXTRACTS, REGISTRY), as_of)


def municipality_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank municipalities as head-office hubs using PageRank.

    ``sedes_externas`` counts the sites elsewhere whose head office is in the municipality.
    ``puntaje`` also accounts for the centrality of those sites' municipalities, and sums to 1.
    """
    return compute_hub_rank(read_table(spark, data_dir, REGISTRY))
