"""Split capacity records into facts and rejects by whether their tax id matches a provider.

An unmatched tax id is the only cause of rejection: an unparseable quantity is stored as 0 and an
unparseable cut-off date as null. Fact and reject counts therefore always sum to the input count.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.functions.columns import ColumnOrName, as_column
from aforo.functions.dates import cutoff_date, timestamp_literal
from aforo.functions.json_text import row_to_json
from aforo.functions.numbers import is_digits, quantity
from aforo.functions.text import empty_to_null, join_labels
from aforo.operators.joins import lookup_join
from aforo.operators.ordering import add_row_numbers
from aforo.operators.sizing import materialize_if_large, spread
from aforo.period import RUN_TIME
from aforo.plans.model.dimensions import NIT, providers, select_registered_nits
from aforo.schemas import CAPACITY, FACTS, PROVIDERS, REGISTRY, REJECTS
from aforo.sinks.scratch import materialize
from aforo.sinks.warehouse import Warehouse
from aforo.sources.tables import read_tables

QUANTITY_TEXT = "num_cantidad_capacidad_instalada"
MEASURES = [
    "servicio_codigo",
    "servicio_nombre",
    "capacidad_cantidad",
    "fecha_corte_capacidad",
]
MEASURES_SCHEMA = (
    "servicio_codigo string, servicio_nombre string, "
    "capacidad_cantidad int, fecha_corte_capacidad date"
)

# Rejection reasons in output order, followed by the fallback used when none applies.
NO_NIT = "NIT_NULO_O_VACIO"
UNKNOWN_NIT = "NIT_NO_EXISTE_EN_REPS"
BAD_QUANTITY = "CANTIDAD_NO_NUMERICA"
OTHER_REASON = "OTRO_ERROR"
REASON_SEPARATOR = " | "


def cast_capacity_records(
    capacity: DataFrame,
    *extra_columns: str,
    quantity_parser: Callable[[str], Column] = quantity
) -> DataFrame:
    """Rename capacity columns to the model's schema and parse the quantity and cut-off date."""
    return capacity.select(
        CAPACITY.key,
        *extra_columns,
        F.col("nit_ips").alias(NIT),
        F.col("nom_grupo_capacidad").alias("servicio_codigo"),
        F.col("nom_descripcion_capacidad").alias("servicio_nombre"),
        quantity_parser(QUANTITY_TEXT).alias("capacidad_cantidad"),
        cutoff_date("fecha_corte").alias("fecha_corte_capacidad"),
    )


def match_providers(records: DataFrame, provider_dim: DataFrame) -> DataFrame:
    """Add ``prestador_id`` to typed records with a null-safe left join on the exact NIT."""
    return lookup_join(
        records, provider_dim.select(NIT, PROVIDERS.key), [NIT], [CAPACITY.key]
    )


def split_matched(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into (matched, unmatched) by whether they have a provider key."""
    has_provider = F.col(PROVIDERS.key).isNotNull()
    return records.filter(has_provider), records.filter(~has_provider)


def build_rejection_reasons(
    nit: ColumnOrName, is_registered: Column, amount: ColumnOrName
) -> Column:
    """Concatenate all rejection reasons. A sign or decimal point makes an amount non-numeric."""
    reason_conditions = {
        NO_NIT: empty_to_null(nit).isNull(),
        UNKNOWN_NIT: ~is_registered,
        BAD_QUANTITY: ~is_digits(as_column(amount).cast("string")),
    }
    return F.coalesce(
        empty_to_null(join_labels(reason_conditions, REASON_SEPARATOR)),
        F.lit(OTHER_REASON),
    )


def reject_columns(run_time: datetime) -> list[Column]:
    """Map an unmatched typed record to the reject table's columns, excluding the surrogate key.

    The quantity is already an integer here, so only negative values are flagged as non-numeric.
    """
    null_provider_key = F.lit(None).cast("bigint").alias(PROVIDERS.key)
    return [
        build_rejection_reasons(NIT, F.lit(False), "capacidad_cantidad").alias(
            "motivo_rechazo"
        ),
        F.lit(CAPACITY.name).alias("tabla_origen"),
        row_to_json([NIT, *MEASURES, null_provider_key]).alias("registro_crudo"),
        timestamp_literal(run_time).alias("fecha_rechazo"),
    ]


def facts(matched: DataFrame) -> DataFrame:
    return add_row_numbers(matched, CAPACITY.key, FACTS.key).select(*FACTS.columns)


def rejects(unmatched: DataFrame, run_time: datetime) -> DataFrame:
    numbered = add_row_numbers(unmatched, CAPACITY.key, REJECTS.key)
    return numbered.select(REJECTS.key, *reject_columns(run_time))


def find_unregistered_records(registry: DataFrame, capacity: DataFrame) -> DataFrame:
    """Return the raw capacity records that are rejected because their NIT is not registered."""
    nits = select_registered_nits(registry, "nit_ips").distinct()
    return lookup_join(
        capacity, materialize_if_large(nits), ["nit_ips"], [CAPACITY.key], "left_anti"
    )


def fact_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the typed capacity records that match a provider.

    ``capacidad_id`` follows the staging order without gaps. ``servicio_codigo`` holds the name of
    the service group. Duplicate records and negative quantities are retained.
    """
    registry, capacity = read_tables(spark, data_dir, REGISTRY, CAPACITY)
    provider_keys = materialize_if_large(providers(registry).select(NIT, PROVIDERS.key))
    records = cast_capacity_records(spread(capacity, CAPACITY.key))
    matched, _ = split_matched(match_providers(records, provider_keys))
    return facts(materialize(matched.drop(NIT)))


def quarantine_rejects(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Overwrite the reject table with the capacity records that have no matching provider.

    Each row includes its rejection reasons and a JSON payload of the typed record
    (``registro_crudo``) for replay. A run without rejects leaves the table empty.
    """
    unmatched = cast_capacity_records(
        find_unregistered_records(*read_tables(spark, data_dir, REGISTRY, CAPACITY))
    )
    warehouse = Warehouse.open(spark, location)
    # Materialize first so that a quantity overflow fails before existing rejects are overwritten.
    warehouse.replace(REJECTS, rejects(materialize(unmatched), run_time))
    return warehouse.read(REJECTS)
