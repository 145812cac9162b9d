"""Incrementally load the capacity records that landed since the last load."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.functions.dates import month_start, timestamp_literal
from aforo.operators.sizing import spread
from aforo.plans.model.dimensions import NIT, providers
from aforo.plans.model.facts import (
    MEASURES,
    MEASURES_SCHEMA,
    match_providers,
    reject_columns,
    split_matched,
    cast_capacity_records,
)
from aforo.schemas import AUDIT_LOG, CAPACITY, CORE, PROVIDERS, REGISTRY, STAGING
from aforo.session import run_concurrently
from aforo.sinks.audit import AuditLog, utc_now
from aforo.sinks.restartable import BATCH, BatchTable
from aforo.sinks.scratch import discard, materialize, materialize_with_metrics
from aforo.sinks.warehouse import Warehouse
from aforo.sources.tables import read_tables

MONTHLY_FACTS = "fact_capacidad_por_mes"
YEARLY_LOADS = (datetime(2025, 1, 1), datetime(2026, 1, 1))

# Composite key of a staged record. IDs alone are not unique: they reset when staging is replaced.
_RECORD_KEY = [CAPACITY.key, "fecha_carga"]


class IncrementalFacts:
    """A fact table partitioned by load batch and cut-off month.

    Late-arriving records add a file to their cut-off month without rewriting existing data. Each
    load tracks the keys it processed, so late records with an old landing time are still picked up.

    Loads are idempotent. The audit row is written last and commits the load: a rerun before the
    commit overwrites the same partitions, and a rerun after it finds nothing to process.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.facts = BatchTable(
            warehouse.spark,
            f"{warehouse.location}/{CORE}/{MONTHLY_FACTS}",
            f"stg_ciips_id bigint, prestador_id bigint, {MEASURES_SCHEMA}, mes_corte date",
            partition_by=["mes_corte"],
        )
        self.rejects = BatchTable(
            warehouse.spark,
            f"{warehouse.location}/{STAGING}/stg_rechazos_por_lote",
            "stg_ciips_id bigint, motivo_rechazo string, tabla_origen string, "
            "registro_crudo string, fecha_rechazo timestamp_ntz",
        )
        self._taken = BatchTable(
            warehouse.spark,
            f"{warehouse.location}/{STAGING}/stg_cargados_por_lote",
            "stg_ciips_id bigint, fecha_carga timestamp_ntz",
        )

    def progress(self) -> tuple[int, datetime | None]:
        """Return the number of committed loads and their landing-time high watermark."""
        loads = self._warehouse.read(AUDIT_LOG).filter(
            F.col("tabla_destino") == MONTHLY_FACTS
        )
        count, message = loads.agg(
            F.count("*"), F.max_by("mensaje_resultado", AUDIT_LOG.key)
        ).first()
        return count, (
            datetime.fromisoformat(message.rpartition(" ")[2]) if message else None
        )

    def load(
        self,
        capacity: DataFrame,
        provider_dim: DataFrame,
        landed_before: datetime | None = None,
    ) -> None:
        """Load unprocessed records, optionally only those that landed before ``landed_before``."""
        last_batch_id, previous_watermark = self.progress()
        source_df = capacity
        if landed_before is not None:
            source_df = capacity.filter(
                F.col("fecha_carga") < timestamp_literal(landed_before)
            )
        processed_keys = self._taken.read(before=last_batch_id + 1)
        new_keys = materialize(
            source_df.select(*_RECORD_KEY).join(
                processed_keys, _RECORD_KEY, "left_anti"
            )
        )
        min_landed_at, max_landed_at = new_keys.agg(
            F.min("fecha_carga"), F.max("fecha_carga")
        ).first()
        landed_before = landed_before or (
            max_landed_at and max_landed_at + timedelta(microseconds=1)
        )
        watermark = max(filter(None, (previous_watermark, landed_before)), default=None)
        if min_landed_at is None and watermark == previous_watermark:
            discard(new_keys)
            return

        audit = AuditLog(self._warehouse)
        batch_id = last_batch_id + 1
        recent_df = source_df.filter(
            F.col("fecha_carga") >= timestamp_literal(min_landed_at or watermark)
        )
        batch_df = recent_df.join(new_keys, _RECORD_KEY, "left_semi")
        joined_df, counts = materialize_with_metrics(
            match_providers(
                cast_capacity_records(spread(batch_df, CAPACITY.key)), provider_dim
            ),
            records=F.count("*"),
            facts=F.count(PROVIDERS.key),
        )
        matched_df, unmatched_df = split_matched(joined_df)
        cutoff_month = month_start("fecha_corte_capacidad").alias("mes_corte")
        facts = matched_df.select(CAPACITY.key, PROVIDERS.key, *MEASURES, cutoff_month)
        rejects = unmatched_df.select(CAPACITY.key, *reject_columns(utc_now()))
        run_concurrently(
            self._warehouse.spark,
            lambda: self.facts.write(facts, batch_id),
            lambda: self.rejects.write(rejects, batch_id),
            lambda: self._taken.write(new_keys, batch_id),
        )
        discard(new_keys, joined_df)
        message = f"{BATCH} {batch_id}: fecha_carga < {watermark.isoformat()}"
        audit.step(
            MONTHLY_FACTS, counts["facts"], counts["records"] - counts["facts"], message
        )

    def read(self) -> DataFrame:
        """Return the facts from committed loads."""
        committed_df = self.facts.read(before=self.progress()[0] + 1)
        return committed_df.select(
            CAPACITY.key, BATCH, PROVIDERS.key, *MEASURES, "mes_corte"
        )


def fact_incremental_load(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    backfill: Sequence[datetime] = YEARLY_LOADS,
) -> DataFrame:
    """Update the monthly fact table with one load per ``backfill`` time, then one for the rest.

    Returns the stored facts with their batch ID (``lote``) and cut-off month (``mes_corte``).
    The last backfill step is repeated before the final unbounded load to simulate a restart.
    """
    registry, capacity = read_tables(spark, data_dir, REGISTRY, CAPACITY)
    provider_keys = materialize(providers(registry).select(NIT, PROVIDERS.key))
    table = IncrementalFacts(Warehouse.open(spark, location))
    for landed_before in (*backfill, *backfill[-1:], None):
        table.load(capacity, provider_keys, landed_before)
    return table.read()
