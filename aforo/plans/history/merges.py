"""Upserts into stored tables, as an alternative to a full rebuild.

A merge writes the table's next version alongside the current one, so an interrupted merge changes
nothing and is safe to retry. Each row records the action the last merge applied to it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.operators.joins import null_safe_join
from aforo.operators.ordering import highest, add_row_numbers
from aforo.operators.sizing import materialize_if_large
from aforo.period import RUN_TIME
from aforo.plans.history.snapshots import latest_extract
from aforo.plans.ingest.staging import read_landed_capacity
from aforo.plans.model.dimensions import (
    FIRST_SEEN,
    NIT,
    PROVIDER_ATTRIBUTES,
    providers,
    deduplicate_providers_by_nit,
)
from aforo.plans.reports.series import SERIES, get_latest_reports
from aforo.schemas import CAPACITY, EXTRACTS, PROVIDERS, REGISTRY
from aforo.session import run_concurrently
from aforo.sinks.restartable import SnapshotTable
from aforo.sinks.scratch import scratch_path
from aforo.sources.tables import read_table

NEW, UPDATED = "NUEVO", "ACTUALIZADO"
_CAPACITY_VALUE_COLUMNS = ["fecha_corte", "cantidad", "nit"]


def upsert_providers(existing: DataFrame, registry: DataFrame) -> DataFrame:
    """Upsert providers by NIT, preserving surrogate keys and retaining absent providers."""
    incoming = deduplicate_providers_by_nit(registry)
    attributes = F.struct(*PROVIDER_ATTRIBUTES)
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(new.isNull(), "AUSENTE")
        .when(new == old, "SIN_CAMBIO")
        .otherwise(UPDATED)
    )
    joined = null_safe_join(
        existing.select(PROVIDERS.key, NIT, attributes.alias("old")),
        incoming.select(NIT, attributes.alias("new")),
        [NIT],
        "left",
    )
    merged = joined.withColumns({"standing": F.coalesce(new, old), "accion": action})

    new_providers = materialize_if_large(
        null_safe_join(incoming, existing.select(NIT), [NIT], "left_anti")
    )
    numbered = add_row_numbers(
        new_providers, FIRST_SEEN, PROVIDERS.key, highest(existing, PROVIDERS.key) + 1
    )
    inserts = numbered.select(*PROVIDERS.columns, F.lit(NEW).alias("accion"))
    return inserts.unionByName(
        merged.select(PROVIDERS.key, NIT, "standing.*", "accion")
    )


def upsert_capacity(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert capacity values by series, ignoring incoming rows with an earlier cut-off date."""
    values = F.struct(*_CAPACITY_VALUE_COLUMNS)
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), NEW)
        .when(new.isNull(), "SIN_NOVEDAD")
        .when(new.fecha_corte >= old.fecha_corte, UPDATED)
        .otherwise("IGNORADO")
    )
    return (
        existing.select(*SERIES, values.alias("old"))
        .join(incoming.select(*SERIES, values.alias("new")), SERIES, "full")
        .withColumn("accion", action)
        .withColumn(
            "standing", F.when(F.col("accion").isin(NEW, UPDATED), new).otherwise(old)
        )
        .select(*SERIES, "standing.*", "accion")
    )


def _get_or_create_table(
    location: str | None, name: str, initial_rows: DataFrame
) -> SnapshotTable:
    """Return the stored table, computing and writing ``initial_rows`` only if it does not exist."""
    spark = initial_rows.sparkSession
    rows = initial_rows.withColumn("accion", F.lit(NEW))
    table = SnapshotTable(
        spark, f"{location or scratch_path(spark, 'merge')}/{name}", rows.schema
    )
    if table.version() < 0:
        table.write(rows)
    return table


def provider_upsert(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge the registry into a stored provider dimension, initialized from the latest extract.

    Unlike a rebuild, this never changes a surrogate key. ``accion`` is 'NUEVO', 'ACTUALIZADO',
    'SIN_CAMBIO', or 'AUSENTE' for a provider that is no longer in the registry.
    """
    initial_rows = providers(
        latest_extract(read_table(spark, data_dir, EXTRACTS)), EXTRACTS.key
    )
    table = _get_or_create_table(location, "dim_prestador_vigente", initial_rows)
    table.write(upsert_providers(table.read(), read_table(spark, data_dir, REGISTRY)))
    return table.read()


def current_capacity_merge(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge the landed delivery into the current capacity table, initialized from staging.

    ``accion`` is 'NUEVO', 'ACTUALIZADO', 'IGNORADO' for an incoming value that is older than the
    stored one, or 'SIN_NOVEDAD' for a series missing from the delivery.
    """
    initial_rows = get_latest_reports(read_table(spark, data_dir, CAPACITY), ()).select(
        *SERIES, *_CAPACITY_VALUE_COLUMNS
    )
    table, incoming = run_concurrently(
        spark,
        lambda: _get_or_create_table(location, "capacidad_vigente", initial_rows),
        lambda: read_landed_capacity(spark, data_dir, RUN_TIME),
    )
    table.write(upsert_capacity(table.read(), get_latest_reports(incoming, ())))
    return table.read()
