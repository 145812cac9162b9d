"""Run history, data quality trends and load volume anomalies from the audit log."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from aforo.functions.columns import total
from aforo.operators.constraints import FAILED, PASSED, WARNING
from aforo.operators.ordering import (
    add_trailing_window_columns,
    add_exclusive_prefix_sum,
)
from aforo.plans.quality.checks import (
    BALANCE_MESSAGE,
    MESSAGE_SEPARATOR,
    NAMES_MESSAGE,
    ORPHANS_MESSAGE,
)
from aforo.schemas import AUDIT_LOG, CAPACITY, FACTS, REJECTS
from aforo.sinks.audit import ABORTED, QUALITY_PREFIX, SUCCEEDED, WHOLE_RUN
from aforo.sources.tables import read_table

_SUMMARY = QUALITY_PREFIX + MESSAGE_SEPARATOR.join(
    [ORPHANS_MESSAGE, NAMES_MESSAGE, BALANCE_MESSAGE]
)
_SUMMARY_VALUES = [
    "status_1",
    "orphans",
    "status_2",
    "status_3",
    "staged",
    "facts",
    "rejects",
]
_STATUS = rf"\E({PASSED}|{FAILED}|{WARNING})\Q"
_COUNT = r"\E([0-9]{1,12})\Q"
_SUMMARY_PATTERN = rf"\A\Q{_SUMMARY}\E\z".replace("%s", _STATUS).replace("%d", _COUNT)


def runs(audit_log: DataFrame) -> DataFrame:
    """Aggregate the audit log to one row per finished run.

    The log has no run id, so one is derived by counting the end-of-run entries before each row.
    """
    target_table = F.col("tabla_destino")
    is_run_end = target_table == WHOLE_RUN
    latest_counts = (
        F.max_by(
            "registros_insertados", F.when(target_table == table.name, F.col("log_id"))
        ).alias(name)
        for name, table in (
            ("preparados", CAPACITY),
            ("hechos", FACTS),
            ("rechazos", REJECTS),
        )
    )
    has_count_mismatch = F.col("registros_leidos") != F.col("registros_insertados")
    is_reconciled = F.expr("preparados = CAST(hechos AS DECIMAL(20)) + rechazos")
    return (
        add_exclusive_prefix_sum(audit_log, is_run_end.cast("int"), ["log_id"], "run")
        .groupBy("run")
        .agg(
            F.max("log_id").alias("log_id"),
            F.max(F.when(is_run_end, F.col("estado"))).alias("estado"),
            F.min("fecha_ejecucion").alias("inicio"),
            F.count_if(~is_run_end).alias("pasos"),
            F.count_if(~is_run_end & has_count_mismatch).alias("cargas_descuadradas"),
            *latest_counts,
        )
        .filter("estado IS NOT NULL")
        .withColumn(
            "balance", F.when(is_reconciled, PASSED).when(~is_reconciled, WARNING)
        )
        .drop("run")
    )


def summarize_monthly_quality(audit_log: DataFrame) -> DataFrame:
    """Aggregate logged quality summaries by month.

    Summaries are parsed with a regex built from the same templates used to write them.
    """
    message = F.col("mensaje_resultado")
    backreferences = ",".join(
        f"${number}" for number in range(1, len(_SUMMARY_VALUES) + 1)
    )
    parsed_values = F.split(
        F.regexp_replace(message, _SUMMARY_PATTERN, backreferences), ","
    )
    fields = {
        name: F.get("summary", position)
        for position, name in enumerate(_SUMMARY_VALUES)
    }
    return (
        audit_log.filter(F.col("tabla_destino") == WHOLE_RUN)
        .withColumn("summary", F.when(message.rlike(_SUMMARY_PATTERN), parsed_values))
        .groupBy(F.trunc("fecha_ejecucion", "month").alias("mes"))
        .agg(
            F.count("*").alias("ejecuciones"),
            F.count_if(F.col("estado") == ABORTED).alias("fallidas"),
            F.count("summary").alias("legibles"),
            *(
                F.count_if(fields[f"status_{n}"] != PASSED).alias(f"alertas_{n}")
                for n in (1, 2, 3)
            ),
            total(fields["orphans"].cast("bigint")).alias("huerfanos"),
            total(fields["staged"].cast("bigint")).alias("preparados"),
            total(fields["rejects"].cast("bigint")).alias("rechazos"),
        )
    )


def detect_volume_anomalies(
    audit_log: DataFrame, window_size: int, tolerance: float
) -> DataFrame:
    """Return loads whose relative deviation from the trailing mean exceeds ``tolerance``.

    The mean covers the row counts of the same table's previous ``window_size`` successful loads.
    """
    loads = audit_log.filter(
        (F.col("estado") == SUCCEEDED)
        & (F.col("tabla_destino") != WHOLE_RUN)
        & F.col("registros_insertados").isNotNull()
    ).select("log_id", "tabla_destino", "fecha_ejecucion", "registros_insertados")
    # Use decimal sums so that rounding errors cannot flag a load exactly on the threshold.
    inserted = F.col("registros_insertados").cast("decimal(20)")
    trailing_sum = F.col("recent")

    def build_trailing_sum(window: WindowSpec) -> dict:
        return {
            "recent": F.when(
                F.count("*").over(window) == window_size, F.sum(inserted).over(window)
            )
        }

    return (
        add_trailing_window_columns(
            loads, window_size, "log_id", ["tabla_destino"], build_trailing_sum
        )
        .filter(
            (trailing_sum > 0)
            & (
                F.abs(inserted * window_size - trailing_sum)
                > trailing_sum * Decimal(str(tolerance))
            )
        )
        .select(
            *loads.columns,
            (trailing_sum.cast("double") / window_size).alias("media_previa"),
        )
    )


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per logged run, with its step count, row counts and reconciliation status.

    Runs are delimited by end-of-run entries; rows after the last such entry are excluded.
    ``cargas_descuadradas`` counts the steps whose read and inserted row counts differ.
    """
    return runs(read_table(spark, data_dir, AUDIT_LOG))


def quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of failed runs and of post-load checks that did not pass.

    ``legibles`` counts runs with a parseable quality summary. For those runs, ``alertas_1`` to
    ``alertas_3`` count each check's failures or warnings, and the last three columns sum the
    reported row counts.
    """
    return summarize_monthly_quality(read_table(spark, data_dir, AUDIT_LOG))


def load_volume_anomalies(
    spark: SparkSession, data_dir: str, history: int = 10, tolerance: float = 0.25
) -> DataFrame:
    """Return loads whose row count deviates sharply from the same table's recent loads.

    A truncated extract loads without errors and is only detectable by its size. ``media_previa`` is
    the mean row count of the table's previous ``history`` successful loads.
    """
    return detect_volume_anomalies(
        read_table(spark, data_dir, AUDIT_LOG), history, tolerance
    )
