"""Capacity as time series: one per site, service group and service.

A site reports the same service at many cut-offs, and sometimes twice for one cut-off, in which
case the later record supersedes the earlier. The series are built from the capacity records
alone, using each record's own location names; the registry is not used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.functions.dates import cutoff_date
from aforo.functions.numbers import parse_quantity
from aforo.functions.text import clean_text
from aforo.operators.dedup import last_per_key
from aforo.operators.sizing import spread
from aforo.plans.model.facts import QUANTITY_TEXT
from aforo.schemas import CAPACITY
from aforo.sources.tables import read_table

SERVICE = ["grupo", "servicio"]
SERIES = ["sede", *SERVICE]
_OWN_LABELS = ("departamento", "municipio", "naturaleza")


def with_service(records: DataFrame) -> DataFrame:
    """Add the cleaned service group and service columns."""
    return records.withColumns(
        {
            "grupo": clean_text("nom_grupo_capacidad"),
            "servicio": clean_text("nom_descripcion_capacidad"),
        }
    )


def select_series_records(capacity: DataFrame) -> DataFrame:
    """Select the records with non-null series keys, adding the cut-off as a nullable ``day``.

    Callers drop undated records after they aggregate. Spark would push an earlier filter below
    the projection and parse every date twice.
    """
    keyed_records = capacity.filter(
        "c_digo_sede IS NOT NULL AND nom_grupo_capacidad IS NOT NULL "
        "AND nom_descripcion_capacidad IS NOT NULL"
    ).withColumnRenamed("c_digo_sede", "sede")
    return with_service(spread(keyed_records, CAPACITY.key)).select(
        *SERIES,
        CAPACITY.key,
        cutoff_date("fecha_corte").alias("day"),
        QUANTITY_TEXT,
        "nit_ips",
        *_OWN_LABELS,
    )


def build_series_reports(capacity: DataFrame, *label_cols: str) -> DataFrame:
    """Deduplicate to the latest record per series and cut-off.

    ``label_cols`` are included after cleaning. ``cantidad`` may be null.
    """
    records = select_series_records(capacity).select(
        *SERIES,
        "day",
        F.col("day").alias("fecha_corte"),
        CAPACITY.key,
        QUANTITY_TEXT,
        *label_cols,
    )
    return (
        last_per_key(records, [*SERIES, "day"], CAPACITY.key)
        .filter("fecha_corte IS NOT NULL")
        .select(
            *SERIES,
            "fecha_corte",
            parse_quantity(QUANTITY_TEXT).alias("cantidad"),
            *(clean_text(label).alias(label) for label in label_cols),
        )
    )


def get_latest_reports(
    capacity: DataFrame, label_cols: tuple[str, ...] = _OWN_LABELS
) -> DataFrame:
    """Return the report with the latest cut-off for each series, using a single aggregation."""
    records = select_series_records(capacity).drop(
        *(set(_OWN_LABELS) - set(label_cols))
    )
    return (
        last_per_key(records, SERIES, "day", CAPACITY.key)
        .filter("day IS NOT NULL")
        .select(
            *SERIES,
            CAPACITY.key,
            F.col("day").alias("fecha_corte"),
            F.coalesce(parse_quantity(QUANTITY_TEXT), F.lit(0)).alias("cantidad"),
            F.col("nit_ips").alias("nit"),
            *(clean_text(label).alias(label) for label in label_cols),
        )
    )


def current_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quantity that each site reported for each service.

    Unlike the model's facts, these can be summed without double counting across reports.
    Non-numeric quantities become 0.
    """
    return get_latest_reports(read_table(spark, data_dir, CAPACITY))
