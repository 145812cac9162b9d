"""Reports on the model's facts, which attribute all of a provider's capacity to its first site.

Records are aggregated by tax id before joining to a dimension, which avoids skew even when one
provider has a third of all records. Only the flat extract joins at record level.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aforo.functions.codes import department_code, padded_municipality
from aforo.functions.dates import freshness, month_start
from aforo.functions.numbers import percent
from aforo.functions.text import clean_text
from aforo.operators.joins import null_safe_join, lookup_join
from aforo.operators.ordering import add_row_numbers
from aforo.operators.sizing import materialize_if_large, spread
from aforo.period import AS_OF
from aforo.plans.model.dimensions import (
    NIT,
    build_departments,
    build_municipalities,
    providers,
    deduplicate_providers_by_nit,
    sites,
)
from aforo.plans.model.facts import MEASURES, cast_capacity_records
from aforo.schemas import (
    CAPACITY,
    DEPARTMENTS,
    FACTS,
    MUNICIPALITIES,
    PROVIDERS,
    REGISTRY,
)
from aforo.sinks.scratch import materialize, scratch_path
from aforo.sources.tables import read_tables

CARE_INSTITUTION = "IPS"


def _records(capacity: DataFrame, *extra_cols: str) -> DataFrame:
    return cast_capacity_records(spread(capacity, CAPACITY.key), *extra_cols)


def _get_providers_with_location(registry: DataFrame) -> DataFrame:
    """Return the providers that have a municipality, with its department code."""
    return (
        deduplicate_providers_by_nit(registry)
        .filter(F.col(MUNICIPALITIES.key).isNotNull())
        .select(
            NIT,
            MUNICIPALITIES.key,
            department_code(MUNICIPALITIES.key).alias(DEPARTMENTS.key),
        )
    )


def build_flat_extract(registry: DataFrame, capacity: DataFrame) -> DataFrame:
    """Denormalize facts with provider and location, joining the dimensions to each other first."""
    locations = build_municipalities(registry).join(
        build_departments(registry), DEPARTMENTS.key
    )
    dimension_cols = [
        *DEPARTMENTS.columns,
        MUNICIPALITIES.key,
        "municipio_nombre",
        PROVIDERS.key,
        NIT,
        "prestador_nombre",
    ]
    provider_dim = lookup_join(
        providers(registry),
        materialize_if_large(locations),
        [MUNICIPALITIES.key],
        [NIT],
    )
    records = cast_capacity_records(spread(capacity, CAPACITY.key))
    matched = lookup_join(
        records,
        materialize(provider_dim.select(*dimension_cols)),
        [NIT],
        [CAPACITY.key],
        "inner",
    )
    # Assign row numbers before filtering so that the ids match the fact table.
    return (
        add_row_numbers(materialize_if_large(matched), CAPACITY.key, FACTS.key)
        .filter(F.col(MUNICIPALITIES.key).isNotNull())
        .select(FACTS.key, *dimension_cols, *MEASURES)
    )


def summarize_by_provider(registry: DataFrame, capacity: DataFrame) -> DataFrame:
    summary = (
        _records(capacity)
        .groupBy(NIT, clean_text("servicio_codigo").alias("grupo"))
        .agg(
            F.count("*").alias("hechos"),
            F.sum("capacidad_cantidad").alias("unidades"),
            F.count_distinct(clean_text("servicio_nombre")).alias("servicios"),
            F.min("fecha_corte_capacidad").alias("primer_corte"),
            F.max("fecha_corte_capacidad").alias("ultimo_corte"),
        )
    )
    return null_safe_join(summary, providers(registry), [NIT]).select(
        PROVIDERS.key, "grupo", NIT, "prestador_nombre", *summary.columns[2:]
    )


def summarize_by_department(registry: DataFrame, capacity: DataFrame) -> DataFrame:
    """Aggregate capacity by department, service group and month.

    The first aggregation leaves one row per provider, group and month, so counting providers
    does not need a distinct count.
    """
    group_keys = ["grupo", "mes"]
    per_provider = (
        _records(capacity)
        .groupBy(
            NIT,
            clean_text("servicio_codigo").alias("grupo"),
            month_start("fecha_corte_capacidad").alias("mes"),
        )
        .agg(F.sum("capacidad_cantidad").alias("unidades"))
    )
    return (
        null_safe_join(per_provider, _get_providers_with_location(registry), [NIT])
        .groupBy(DEPARTMENTS.key, *group_keys)
        .agg(
            F.sum("unidades").alias("unidades"),
            F.count("*").alias("prestadores"),
            F.count_distinct(MUNICIPALITIES.key).alias("municipios"),
        )
        .join(build_departments(registry), DEPARTMENTS.key)
        .select(
            DEPARTMENTS.key,
            *group_keys,
            "departamento_nombre",
            "unidades",
            "prestadores",
            "municipios",
        )
    )


def summarize_provider_freshness(
    registry: DataFrame, capacity: DataFrame, as_of: date
) -> DataFrame:
    latest = (
        _records(capacity)
        .groupBy(NIT)
        .agg(F.max("fecha_corte_capacidad").alias("latest"))
    )
    return (
        null_safe_join(latest, _get_providers_with_location(registry), [NIT])
        .groupBy(DEPARTMENTS.key, freshness("latest", as_of).alias("semaforo_vigencia"))
        .agg(
            F.count("*").alias("prestadores"),
            F.expr("count_if(latest IS NULL) AS sin_fecha"),
        )
        .withColumn(
            "todos", F.sum("prestadores").over(Window.partitionBy(DEPARTMENTS.key))
        )
        .withColumn("porcentaje", percent("prestadores", "todos"))
        .drop("todos")
    )


def compare_provider_and_site_locations(
    registry: DataFrame, capacity: DataFrame
) -> DataFrame:
    """Sum units per municipality by both provider location and site location.

    A record whose site is unknown or has no municipality falls back to its provider's location.
    """
    per_site = materialize_if_large(
        cast_capacity_records(capacity, "c_digo_sede")
        .groupBy(NIT, F.col("c_digo_sede").alias("sede"))
        .agg(F.sum("capacidad_cantidad").alias("units"))
    )
    provider_locations = deduplicate_providers_by_nit(registry).select(
        NIT, padded_municipality(MUNICIPALITIES.key).alias("booked")
    )
    site_locations = sites(registry, ["municipiosede"]).select(
        "sede", padded_municipality("municipiosede").alias("sited")
    )
    joined = lookup_join(
        lookup_join(per_site, provider_locations, [NIT], ["sede"], "inner"),
        site_locations,
        ["sede"],
        [NIT],
    )
    return (
        joined.selectExpr(
            "stack(2, booked, units, 0L, coalesce(sited, booked), 0L, units) "
            "AS (municipio_codigo, by_provider, by_site)"
        )
        .groupBy(MUNICIPALITIES.key)
        .agg(
            F.expr("sum(by_provider) AS unidades_por_prestador"),
            F.expr("sum(by_site) AS unidades_por_sede"),
            F.expr("sum(by_site) - sum(by_provider) AS diferencia"),
        )
    )


def find_non_reporting_institutions(
    registry: DataFrame, capacity: DataFrame
) -> DataFrame:
    institutions = providers(registry).filter(
        F.col("clase_prestador") == CARE_INSTITUTION
    )
    reporting_nits = capacity.select(F.col("nit_ips").alias(NIT)).distinct()
    site_counts = registry.groupBy(F.col("numeroidentificacion").alias(NIT)).agg(
        F.count_distinct("codigohabilitacionsede").alias("sedes")
    )
    non_reporting = null_safe_join(institutions, reporting_nits, [NIT], "left_anti")
    return null_safe_join(non_reporting, site_counts, [NIT]).select(
        PROVIDERS.key, NIT, "prestador_nombre", MUNICIPALITIES.key, "sedes"
    )


def capacity_detail(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the flat extract for reporting tools, partitioned by department, and read it back.

    Returns one row per fact with its provider, municipality and department. Facts whose provider
    has no municipality are excluded. Any existing extract at ``location`` is overwritten.
    """
    extract = build_flat_extract(*read_tables(spark, data_dir, REGISTRY, CAPACITY))
    output_path = f"{location or scratch_path(spark, 'extract')}/capacidad_detalle"
    writer = extract.write.partitionBy(DEPARTMENTS.key).option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(output_path, "overwrite")
    # Without an explicit schema, Spark would infer the partition value '05' as the integer 5.
    return (
        spark.read.schema(extract.schema).parquet(output_path).select(*extract.columns)
    )


def capacity_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize facts, units, services and reporting date range per provider and service group.

    Units are summed over all cut-offs, from ``primer_corte`` to ``ultimo_corte``. Groups and
    services are compared after cleaning.
    """
    return summarize_by_provider(*read_tables(spark, data_dir, REGISTRY, CAPACITY))


def capacity_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units, providers and municipalities per department, service group and cut-off month.

    Facts are attributed to their provider's department, so the units reconcile with the
    municipality summary. Facts without a cut-off have a null ``mes``.
    """
    return summarize_by_department(*read_tables(spark, data_dir, REGISTRY, CAPACITY))


def freshness_by_department(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count providers per department by whether their latest report is current, ageing or stale.

    Providers whose reports have no parseable date count as current, and are also reported
    separately in ``sin_fecha``.
    """
    return summarize_provider_freshness(
        *read_tables(spark, data_dir, REGISTRY, CAPACITY), as_of
    )


def capacity_by_site_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the units the model attributes to each municipality with the units at its sites.

    A positive ``diferencia`` is capacity located in the municipality but attributed elsewhere.
    The column sums to 0 over all rows.
    """
    return compare_provider_and_site_locations(
        *read_tables(spark, data_dir, REGISTRY, CAPACITY)
    )


def providers_without_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the registered care institutions that have never reported capacity.

    Any fact counts as a report, even with 0 units. ``sedes`` is the number of sites the provider
    has registered.
    """
    return find_non_reporting_institutions(
        *read_tables(spark, data_dir, REGISTRY, CAPACITY)
    )
