"""Streaming monitors for the pipeline's reject rate and bursts of failed runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.functions.columns import total
from aforo.functions.numbers import percent
from aforo.operators.joins import null_safe_join
from aforo.operators.ordering import add_exclusive_prefix_sum
from aforo.plans.model.dimensions import select_registered_nits
from aforo.schemas import AUDIT_LOG, CAPACITY, REGISTRY
from aforo.sinks.audit import ABORTED
from aforo.sinks.restartable import SnapshotTable
from aforo.sinks.scratch import materialize
from aforo.sources.tables import read_table, stream_table
from aforo.streaming.job import StreamJob


class RejectRate(StreamJob):
    """Counts records and rejects in sliding windows of ``days`` days, one starting every midnight.

    Each micro-batch is pre-aggregated by day before being exploded into windows.
    """

    def __init__(self, registry: DataFrame, location: str | None = None, days: int = 7):
        super().__init__(registry.sparkSession, location)
        self._days = days
        nits = select_registered_nits(registry, "nit_ips").distinct()
        self._known = materialize(nits.withColumn("known", F.lit(True)))
        self._windows = SnapshotTable(
            self.spark,
            f"{self.location}/windows",
            "desde date, registros bigint, rechazados bigint, porcentaje decimal(5,2)",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("nit_ips", F.to_date("fecha_carga").alias("day"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        batch_counts = (
            null_safe_join(
                batch.groupBy("nit_ips", "day").count(),
                self._known,
                ["nit_ips"],
                "left",
            )
            .groupBy("day")
            .agg(
                F.sum("count").alias("records"),
                total("count", F.isnull("known")).alias("rejects"),
            )
            .selectExpr(
                f"explode(sequence(day - {self._days - 1}, day))", "records", "rejects"
            )
        )
        windows = (
            self._windows.read()
            .drop("porcentaje")
            .union(batch_counts)
            .groupBy("desde")
            .agg(
                F.sum("registros").alias("registros"),
                F.sum("rechazados").alias("rechazados"),
            )
            .withColumn("porcentaje", percent("rechazados", "registros"))
        )
        self._windows.write(windows, batch_id)

    def result(self) -> DataFrame:
        return self._windows.read()


class FailureIncidents(StreamJob):
    """Sessionizes failures into incidents, with at most ``gap_minutes`` between consecutive ones.

    Failures are bucketed into time slots as long as the gap. All failures in a slot belong to the
    same incident, so only one row is stored per slot, and a slot can only extend the incident of
    the slot immediately before it. Incidents are recomputed from the slots on every batch, so a
    late-arriving row can merge two incidents.
    """

    _SPAN = (
        "inicio timestamp_ntz, fin timestamp_ntz, fallos bigint, primer_log_id bigint"
    )

    def __init__(
        self, spark: SparkSession, location: str | None = None, gap_minutes: int = 60
    ):
        super().__init__(spark, location)
        self._gap = f"INTERVAL {gap_minutes} MINUTES"
        self._slots = SnapshotTable(
            spark, f"{self.location}/slots", f"slot bigint, {self._SPAN}"
        )
        self._incidents = SnapshotTable(spark, f"{self.location}/incidents", self._SPAN)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(F.col("estado") == ABORTED).selectExpr(
            f"(fecha_ejecucion - TIMESTAMP_NTZ '0001-01-01') DIV {self._gap} AS slot",
            "fecha_ejecucion AS inicio",
            "fecha_ejecucion AS fin",
            "1L AS fallos",
            "log_id AS primer_log_id",
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._slots.write(
            self._merged(self._slots.read().union(batch), "slot"), batch_id
        )
        slots = self._slots.read()
        previous_slots = slots.selectExpr("slot + 1 AS slot", "fin AS previous_end")
        starts_incident = F.expr(f"if(inicio <= previous_end + {self._gap}, 0, 1)")
        flagged = slots.join(previous_slots, "slot", "left").withColumn(
            "opens", starts_incident
        )
        with_prefix_sum = add_exclusive_prefix_sum(
            flagged, "opens", ["slot"], "earlier"
        )
        sessionized = with_prefix_sum.withColumn("incident", F.expr("earlier + opens"))
        self._incidents.write(
            self._merged(sessionized, "incident").drop("incident"), batch_id
        )

    def result(self) -> DataFrame:
        return self._incidents.read()

    @staticmethod
    def _merged(intervals: DataFrame, group_key: str) -> DataFrame:
        return intervals.groupBy(group_key).agg(
            F.min("inicio").alias("inicio"),
            F.max("fin").alias("fin"),
            F.sum("fallos").alias("fallos"),
            F.min("primer_log_id").alias("primer_log_id"),
        )


def stream_reject_rate(
    spark: SparkSession, data_dir: str, location: str | None = None, days: int = 7
) -> DataFrame:
    """Track the reject rate of incoming capacity records over sliding windows of ``days`` days.

    Returns one row per non-empty window, with start date ``desde``. Late-arriving records are
    counted in the windows that contain their load time.
    """
    job = RejectRate(read_table(spark, data_dir, REGISTRY), location, days)
    return job.catch_up(stream_table(spark, data_dir, CAPACITY))


def stream_failure_incidents(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    gap_minutes: int = 60,
) -> DataFrame:
    """Group failed runs from the audit log stream into incidents, for one alert per burst.

    Returns one row per incident with its start (``inicio``), end (``fin``), failure count
    (``fallos``) and lowest log id.
    """
    job = FailureIncidents(spark, location, gap_minutes)
    return job.catch_up(stream_table(spark, data_dir, AUDIT_LOG))
