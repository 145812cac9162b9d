"""Checks for duplicate and conflicting records that the model's aggregates hide."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.functions.codes import department_code, padded_municipality
from aforo.functions.columns import fingerprint, total
from aforo.functions.numbers import parse_quantity
from aforo.functions.text import clean_text
from aforo.operators.conform import union_batches
from aforo.operators.joins import lookup_join
from aforo.operators.sizing import materialize_if_large
from aforo.plans.model.dimensions import NIT, sites
from aforo.plans.model.facts import QUANTITY_TEXT
from aforo.plans.reports.series import SERIES, select_series_records
from aforo.schemas import CAPACITY, DATASETS, DEPARTMENTS, REGISTRY, Dataset
from aforo.sources.tables import read_table, read_tables

# Site attributes present in both sources, mapped to (capacity column, registry column).
SHARED_ATTRIBUTES = {
    "nit": ("nit_ips", "numeroidentificacion"),
    "nombre": ("nombre_prestador", "nombreprestador"),
    "naturaleza": ("naturaleza", "naturalezajuridica"),
    "municipio": ("municipio", "municipiosededesc"),
}


def find_exact_duplicates(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row per group of records that are identical in every source column."""
    fingerprint_cols = fingerprint(dataset.columns)
    return (
        records.withColumns(fingerprint_cols)
        .groupBy(*fingerprint_cols, F.col(dataset.nit_column).alias("nit"))
        .agg(
            F.min(dataset.id_column).alias("primer_id"),
            F.max(dataset.id_column).alias("ultimo_id"),
            F.count("*").alias("registros"),
        )
        .filter("registros > 1")
        .selectExpr(
            f"'{dataset.table_name}' AS tabla",
            "primer_id",
            "ultimo_id",
            "registros",
            "nit",
        )
    )


def find_provider_conflicts(registry: DataFrame) -> DataFrame:
    attributes = {
        "nombres": clean_text("nombreprestador"),
        "clases": clean_text("claseprestador"),
        "naturalezas": clean_text("naturalezajuridica"),
        "municipios": padded_municipality("municipiosede"),
    }
    distinct_counts = (
        F.count_distinct(column).alias(name) for name, column in attributes.items()
    )
    return (
        registry.groupBy(F.col("numeroidentificacion").alias(NIT))
        .agg(F.count("*").alias("registros"), *distinct_counts)
        .filter(F.greatest(*attributes) > 1)
    )


def find_report_conflicts(capacity: DataFrame) -> DataFrame:
    """Find conflicting numeric quantities per series and cut-off; ``vigente`` is the last sent."""
    return (
        select_series_records(capacity)
        .withColumn("amount", parse_quantity(QUANTITY_TEXT))
        .groupBy(*SERIES, F.col("day").alias("fecha_corte"))
        .agg(
            F.expr("count(amount, day) AS registros"),
            F.expr("min(amount) AS minimo"),
            F.expr("max(amount) AS maximo"),
            F.expr(
                f"max_by(amount, {CAPACITY.key}) FILTER (WHERE amount IS NOT NULL) AS vigente"
            ),
        )
        .filter("registros > 1 AND minimo < maximo")
    )


def compare_shared_attributes(registry: DataFrame, capacity: DataFrame) -> DataFrame:
    """Count matches and mismatches between the two sources per department and attribute.

    A site repeats the same few values, so records are pre-aggregated before the comparison.
    """
    capacity_cols, registry_cols = zip(*SHARED_ATTRIBUTES.values())
    counts = capacity.groupBy(
        F.col("c_digo_sede").alias("sede"), *capacity_cols
    ).count()
    registry_sites = sites(registry, ["municipiosede", *registry_cols])
    comparisons = (
        F.struct(
            F.lit(name).alias("atributo"),
            (clean_text(a) == clean_text(b)).alias("equal"),
        )
        for name, (a, b) in SHARED_ATTRIBUTES.items()
    )
    is_equal = F.col("equal")
    return (
        lookup_join(
            materialize_if_large(counts),
            registry_sites,
            ["sede"],
            capacity_cols,
            "inner",
        )
        .select("municipiosede", "count", F.inline(F.array(*comparisons)))
        .groupBy(department_code("municipiosede").alias(DEPARTMENTS.key), "atributo")
        .agg(
            total("count", is_equal).alias("iguales"),
            total("count", ~is_equal).alias("distintos"),
            total("count", is_equal.isNull()).alias("sin_dato"),
        )
    )


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates in the staging tables. The model counts every copy.

    Returns one row per duplicate group in either table, with its first and last id and its
    record count (``registros``).
    """
    return union_batches(
        find_exact_duplicates(read_table(spark, data_dir, dataset.table), dataset)
        for dataset in DATASETS
    )


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find providers whose registry records conflict on name, class, legal nature or municipality.

    The dimension keeps only a provider's first record, which hides these conflicts. Returns the
    number of distinct cleaned values of each attribute.
    """
    return find_provider_conflicts(read_table(spark, data_dir, REGISTRY))


def conflicting_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites that reported different quantities for the same service and cut-off.

    The model sums such records, while current capacity treats the latest one (``vigente``) as a
    correction of the others.
    """
    return find_report_conflicts(read_table(spark, data_dir, CAPACITY))


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile capacity records with the registry, per department and attribute.

    Records are joined to their site's first registry entry and compared after cleaning.
    ``sin_dato`` counts the pairs in which either side is null.
    """
    return compare_shared_attributes(*read_tables(spark, data_dir, REGISTRY, CAPACITY))
