"""Replay archived rejects from earlier runs and identify recurring rejections."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aforo.functions.json_text import (
    date_value,
    integer_value,
    parse_object,
    text_value,
)
from aforo.operators.joins import lookup_join
from aforo.plans.model.dimensions import NIT, providers
from aforo.plans.model.facts import MEASURES
from aforo.schemas import (
    BIGINT,
    CAPACITY,
    CORE,
    FACTS,
    PROVIDERS,
    REGISTRY,
    REJECT_ARCHIVE,
    REJECTS,
    Field,
    Table,
)
from aforo.sinks.scratch import materialize
from aforo.sinks.warehouse import Warehouse
from aforo.sources.tables import read_table, read_tables

RECOVERED = "RECUPERADO"
PENDING = "PENDIENTE"
UNREADABLE = "ILEGIBLE"

# Stored separately from the model tables, which are overwritten on every refresh.
RECOVERED_FACTS = Table(
    "fact_capacidad_recuperada",
    (
        Field(REJECTS.key, BIGINT),
        *(Field(field.name, field.type) for field in FACTS.fields[1:]),
    ),
    key=REJECTS.key,
    layer=CORE,
    description="Facts from archived rejects whose provider was registered later.",
)
PENDING_REJECTS = Table(
    "stg_rechazos_pendientes",
    tuple(Field(field.name, field.type) for field in REJECTS.fields),
    key=REJECTS.key,
)


def rematch_archived_rejects(archive: DataFrame, provider_dim: DataFrame) -> DataFrame:
    """Parse each archived capacity reject's JSON payload and retry the provider lookup."""
    is_parseable = F.map_contains_key("copy", NIT)
    field_parsers = {
        NIT: text_value,
        "servicio_codigo": text_value,
        "servicio_nombre": text_value,
        "capacidad_cantidad": lambda value: integer_value(value).try_cast("int"),
        "fecha_corte_capacidad": date_value,
    }
    records = (
        archive.filter(F.col("tabla_origen") == CAPACITY.name)
        .withColumn("copy", parse_object("registro_crudo"))
        .select(
            REJECTS.key,
            is_parseable.alias("readable"),
            *(
                F.when(is_parseable, parser(F.col("copy")[key])).alias(key)
                for key, parser in field_parsers.items()
            ),
        )
    )
    provider_keys = provider_dim.select(NIT, PROVIDERS.key)
    joined = lookup_join(
        records, provider_keys, [NIT], [REJECTS.key], conditions=[F.col("readable")]
    )
    status = (
        F.when(F.col(PROVIDERS.key).isNotNull(), RECOVERED)
        .when(F.col("readable"), PENDING)
        .otherwise(UNREADABLE)
    )
    return joined.select(
        REJECTS.key, status.alias("estado"), NIT, PROVIDERS.key, *MEASURES
    )


def replay_archived_rejects(
    warehouse: Warehouse, archive: DataFrame, provider_dim: DataFrame
) -> DataFrame:
    """Load rejects that now match a provider and quarantine the rest. Idempotent by reject id."""
    results = materialize(rematch_archived_rejects(archive, provider_dim))

    def exclude_recovered(df: DataFrame) -> DataFrame:
        return df.join(warehouse.read(RECOVERED_FACTS), REJECTS.key, "left_anti")

    warehouse.append(
        RECOVERED_FACTS, exclude_recovered(results.filter(F.col("estado") == RECOVERED))
    )
    warehouse.replace(PENDING_REJECTS, exclude_recovered(archive))
    return results


def find_repeatedly_rejected_nits(archive: DataFrame) -> DataFrame:
    """Summarize the NITs that were rejected on more than one day.

    Rejects are pre-aggregated by day, so a NIT's window partition has at most one row per day.
    """
    daily_counts = (
        archive.filter("fecha_rechazo IS NOT NULL")
        .withColumn("nit", parse_object("registro_crudo")[NIT])
        .groupBy(
            text_value(F.col("nit")).alias(NIT), F.to_date("fecha_rechazo").alias("day")
        )
        .agg(F.count_if(text_value(F.col("nit")) != "").alias("rejects"))
        .filter("rejects > 0")
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    rank = F.row_number().over(Window.partitionBy(NIT).orderBy("day"))
    streak_length = F.count("*").over(
        Window.partitionBy(NIT, F.date_sub("day", "rank"))
    )
    return (
        daily_counts.withColumn("rank", rank)
        .withColumn("streak", streak_length)
        .groupBy(NIT)
        .agg(
            F.sum("rejects").alias("rechazos"),
            F.count("*").alias("dias"),
            F.min("day").alias("primer_dia"),
            F.max("day").alias("ultimo_dia"),
            F.max("streak").alias("racha_maxima"),
        )
        .filter("dias > 1")
    )


def reject_replay(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Replay archived rejects against the current providers and load those that now match.

    Returns each archived capacity reject with status 'RECUPERADO' (matched), 'PENDIENTE' (still
    unmatched) or 'ILEGIBLE' (corrupt JSON payload). Replay into the same warehouse is idempotent.
    """
    archive, registry = read_tables(spark, data_dir, REJECT_ARCHIVE, REGISTRY)
    return replay_archived_rejects(
        Warehouse.open(spark, location), archive, providers(registry)
    )


def recurring_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tax ids rejected on multiple days, with their longest rejection streak.

    Unlike one-off rejects, these are worth reporting upstream. ``racha_maxima`` counts consecutive
    calendar days.
    """
    return find_repeatedly_rejected_nits(read_table(spark, data_dir, REJECT_ARCHIVE))
