"""Registry history, built from dated snapshots: past extracts and the current staged copy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aforo.functions.codes import padded_municipality
from aforo.functions.dates import cutoff_date
from aforo.functions.text import clean_text, join_labels
from aforo.operators.joins import lookup_join
from aforo.operators.sizing import materialize_if_large
from aforo.period import AS_OF
from aforo.plans.model.dimensions import NIT, deduplicate_providers_by_nit, sites
from aforo.schemas import CAPACITY, CORE, DATE, EXTRACTS, INT, REGISTRY, Field, Table
from aforo.sinks.warehouse import Warehouse
from aforo.sources.tables import read_tables

TRACKED_COLUMNS = [
    "prestador_nombre",
    "clase_prestador",
    "naturaleza_juridica",
    "municipio_codigo",
]
PROVIDER_VERSIONS = Table(
    "dim_prestador_historia",
    (
        Field(NIT),
        Field("numero_version", INT),
        *(Field(name) for name in TRACKED_COLUMNS),
        Field("valido_desde", DATE),
        Field(
            "valido_hasta", DATE, description="Exclusive; null while the version holds."
        ),
    ),
    layer=CORE,
)


def union_snapshots(extracts: DataFrame, registry: DataFrame, as_of: date) -> DataFrame:
    """Union the extracts before ``as_of`` with the registry, treated as an extract of that date."""
    current_snapshot = registry.select(
        REGISTRY.key, F.lit(as_of), *EXTRACTS.columns[2:]
    )
    return (
        extracts.filter(F.col("extract_date") < as_of)
        .select(*EXTRACTS.columns)
        .union(current_snapshot)
    )


def with_next_snapshot(rows: DataFrame, extracts: DataFrame, as_of: date) -> DataFrame:
    """Add ``next_date``, the snapshot date after each row's ``extract_date``; null for the latest.

    The unpartitioned window sorts at most one row per calendar day.
    """
    dates = (
        extracts.filter(F.col("extract_date") < as_of).select("extract_date").distinct()
    )
    next_date = F.lead("extract_date").over(Window.orderBy("extract_date"))
    calendar = dates.withColumn("next_date", F.coalesce(next_date, F.lit(as_of)))
    return lookup_join(
        rows, materialize_if_large(calendar), ["extract_date"], rows.columns
    )


def latest_extract(extracts: DataFrame) -> DataFrame:
    return extracts.filter(
        F.col("extract_date") == extracts.agg(F.max("extract_date")).scalar()
    )


def build_provider_versions(
    extracts: DataFrame, registry: DataFrame, as_of: date
) -> DataFrame:
    """Build one SCD Type 2 row per provider and run of consecutive, unchanged snapshots.

    Providers are first deduplicated to one row per snapshot, which bounds the window size.
    """
    records = union_snapshots(extracts, registry, as_of).filter(
        "numeroidentificacion IS NOT NULL"
    )
    provider_snapshots = deduplicate_providers_by_nit(
        records, EXTRACTS.key, ["extract_date"]
    )
    window = Window.partitionBy(NIT).orderBy("extract_date")
    attributes = F.struct(*TRACKED_COLUMNS)
    is_same_version = (F.lag("next_date").over(window) == F.col("extract_date")) & (
        F.lag(attributes).over(window) == attributes
    )
    return (
        with_next_snapshot(provider_snapshots, extracts, as_of)
        .withColumn("opens", F.when(is_same_version, 0).otherwise(1))
        .withColumn("numero_version", F.sum("opens").over(window).cast("int"))
        .groupBy(NIT, "numero_version", *TRACKED_COLUMNS)
        .agg(
            F.min("extract_date").alias("valido_desde"),
            F.max_by("next_date", "extract_date").alias("valido_hasta"),
        )
    )


def with_provider_at_cutoff(capacity: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each capacity record to the provider version valid on its cut-off date.

    This is an equi-join on the NIT; the date range only filters that provider's few versions.
    """
    records = capacity.select(
        CAPACITY.key,
        "nit_ips",
        cutoff_date("fecha_corte").alias("fecha_corte_capacidad"),
    )
    is_valid_at_cutoff = F.expr(
        "valido_desde <= fecha_corte_capacidad "
        "AND (valido_hasta IS NULL OR fecha_corte_capacidad < valido_hasta)"
    )
    versions_by_nit = materialize_if_large(versions.withColumnRenamed(NIT, "nit_ips"))
    joined = lookup_join(
        records,
        versions_by_nit,
        ["nit_ips"],
        [CAPACITY.key],
        conditions=[is_valid_at_cutoff],
    )
    return joined.drop("clase_prestador", "valido_desde", "valido_hasta")


def detect_site_changes(extract: DataFrame, registry: DataFrame) -> DataFrame:
    """Return site changes, ignoring case, surrounding whitespace and leading zeros."""
    normalizers = {
        "numeroidentificacion": F.col,
        "nombreprestador": clean_text,
        "claseprestador": clean_text,
        "naturalezajuridica": clean_text,
        "municipiosede": padded_municipality,
    }

    def normalize_sites(records: DataFrame, order_by: str, alias: str) -> DataFrame:
        values = F.struct(
            *(normalize(name).alias(name) for name, normalize in normalizers.items())
        )
        return sites(records, list(normalizers), order_by).select(
            "sede", values.alias(alias)
        )

    old, new = F.col("old"), F.col("new")
    changed_fields = join_labels(
        {name: ~old[name].eqNullSafe(new[name]) for name in normalizers}, ","
    )
    change_type = (
        F.when(old.isNull(), "ALTA")
        .when(new.isNull(), "BAJA")
        .otherwise("MODIFICACION")
    )
    return (
        normalize_sites(extract, EXTRACTS.key, "old")
        .join(normalize_sites(registry, REGISTRY.key, "new"), "sede", "full")
        .filter(~old.eqNullSafe(new))
        .select(
            F.col("sede").alias("codigohabilitacionsede"),
            change_type.alias("cambio"),
            F.when(old.isNotNull() & new.isNotNull(), changed_fields).alias("campos"),
            old["numeroidentificacion"].alias("nit_anterior"),
            new["numeroidentificacion"].alias("nit_actual"),
        )
    )


def provider_history(
    spark: SparkSession, data_dir: str, location: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Write the SCD Type 2 provider dimension, with the validity period of each version.

    A new version starts when the name, class, legal nature or municipality changes, or when a
    provider reappears after an absence. ``valido_hasta`` is exclusive, and null while current.
    """
    warehouse = Warehouse.open(spark, location)
    extracts, registry = read_tables(spark, data_dir, EXTRACTS, REGISTRY)
    warehouse.replace(
        PROVIDER_VERSIONS, build_provider_versions(extracts, registry, as_of)
    )
    return warehouse.read(PROVIDER_VERSIONS)


def capacity_as_of_provider(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each capacity record with its provider's attributes as of the record's cut-off date.

    The dimensional model uses the current registry for every fact. In this point-in-time join, the
    provider columns are null if no version was valid on that date.
    """
    capacity, extracts, registry = read_tables(
        spark, data_dir, CAPACITY, EXTRACTS, REGISTRY
    )
    return with_provider_at_cutoff(
        capacity, build_provider_versions(extracts, registry, as_of)
    )


def registry_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sites added, removed or changed since the latest registry extract.

    ``cambio`` is 'ALTA', 'BAJA' or 'MODIFICACION'. For a modification, ``campos`` lists the changed
    columns.
    """
    extracts, registry = read_tables(spark, data_dir, EXTRACTS, REGISTRY)
    return detect_site_changes(latest_extract(extracts), registry)
