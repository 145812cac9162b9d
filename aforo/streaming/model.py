"""Streaming jobs that incrementally update the model from registry and capacity records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.operators.conform import union_batches
from aforo.operators.joins import null_safe_join, lookup_join
from aforo.operators.sizing import materialize_if_large, spread
from aforo.plans.model.dimensions import (
    NIT,
    PROVIDER_ATTRIBUTES,
    PROVIDER_SOURCE_COLUMNS,
    build_departments,
    build_municipalities,
    provider_columns,
    providers,
    deduplicate_providers_by_nit,
)
from aforo.plans.model.facts import (
    MEASURES,
    MEASURES_SCHEMA,
    match_providers,
    reject_columns,
    split_matched,
    cast_capacity_records,
)
from aforo.plans.model.views import SERVICE_KEY
from aforo.schemas import CAPACITY, DEPARTMENTS, MUNICIPALITIES, PROVIDERS, REGISTRY
from aforo.sinks.audit import utc_now
from aforo.sinks.restartable import BATCH, BatchTable, SnapshotTable
from aforo.sinks.scratch import materialize
from aforo.sources.tables import read_table, stream_table
from aforo.streaming.job import StreamJob, cached, with_running_totals


class FactRouting(StreamJob):
    """Appends each capacity record to either the fact table or the rejects table."""

    def __init__(self, provider_dim: DataFrame, location: str | None = None):
        super().__init__(provider_dim.sparkSession, location)
        self._keys = materialize(provider_dim.select(NIT, PROVIDERS.key))
        base_schema = f"{CAPACITY.key} bigint, {MEASURES_SCHEMA}"
        self.facts = BatchTable(
            self.spark, f"{self.location}/facts", f"{base_schema}, prestador_id bigint"
        )
        self.rejects = BatchTable(
            self.spark,
            f"{self.location}/rejects",
            f"{base_schema}, motivo_rechazo string, tabla_origen string, registro_crudo string, "
            "fecha_rechazo timestamp_ntz",
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        records = cast_capacity_records(spread(batch, CAPACITY.key))
        with cached(match_providers(records, self._keys)) as joined:
            matched, unmatched = split_matched(joined)
            self.facts.write(matched.drop(NIT), batch_id)
            quarantined = unmatched.select(
                CAPACITY.key, *MEASURES, *reject_columns(utc_now())
            )
            self.rejects.write(quarantined, batch_id)

    def result(self) -> DataFrame:
        routes = {"HECHO": self.facts, "RECHAZO": self.rejects}
        return union_batches(
            table.read().withColumn("destino", F.lit(route))
            for route, table in routes.items()
        ).select(
            CAPACITY.key, "destino", PROVIDERS.key, "motivo_rechazo", *MEASURES[2:]
        )


class ProviderDimension(StreamJob):
    """Upserts providers, tracking each one's earliest record and record count in streaming state.

    A provider's surrogate key is the id of the record it was first inserted from, which is unique
    without a counter. The key stays the same if an earlier record arrives late and overwrites the
    attributes.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str | None = None):
        super().__init__(spark, location)
        attributes_ddl = ", ".join(f"{name} string" for name in PROVIDER_ATTRIBUTES)
        schema = (
            f"{NIT} string, {REGISTRY.key} bigint, {attributes_ddl}, registros bigint"
        )
        self._upserts = BatchTable(spark, f"{self.location}/providers", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        record = F.struct(REGISTRY.key, *PROVIDER_SOURCE_COLUMNS)
        return (
            stream.groupBy("numeroidentificacion")
            .agg(
                F.min_by(record, REGISTRY.key).alias("first"),
                F.count("*").alias("registros"),
            )
            .select("numeroidentificacion", "first.*", "registros")
            .select(REGISTRY.key, *provider_columns(), "registros")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._upserts.write(batch, batch_id)

    def result(self) -> DataFrame:
        latest = F.max_by(F.struct(*PROVIDER_ATTRIBUTES, "registros"), BATCH).alias(
            "latest"
        )
        surrogate_key = F.min_by(REGISTRY.key, BATCH).alias(PROVIDERS.key)
        merged = self._upserts.read().groupBy(NIT).agg(surrogate_key, latest)
        return merged.select(NIT, PROVIDERS.key, "latest.*")


class MunicipalitySummary(StreamJob):
    """Merges each micro-batch into the stored totals per municipality and service.

    Distinct counts are not additive, so streaming state tracks the record count of each (provider,
    service) pair. A pair counts as new only if all of its records are in the current batch.
    """

    output_mode = "update"

    _GROUP = ["departamento", "municipio", "service"]

    def __init__(self, registry: DataFrame, location: str | None = None):
        super().__init__(registry.sparkSession, location)
        geo_dim = materialize_if_large(
            build_municipalities(registry).join(
                build_departments(registry), DEPARTMENTS.key
            )
        )
        provider_geo = lookup_join(
            deduplicate_providers_by_nit(registry),
            geo_dim,
            [MUNICIPALITIES.key],
            [NIT],
            "inner",
        )
        self._places = materialize(
            provider_geo.selectExpr(
                NIT,
                "departamento_nombre AS departamento",
                "municipio_nombre AS municipio",
            )
        )
        self._totals = SnapshotTable(
            self.spark,
            f"{self.location}/summary",
            "departamento string, municipio string, service string, tipo_servicio string, "
            "total_unidades_disponibles bigint, numero_ips_reportando bigint",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        records = cast_capacity_records(stream).select(
            NIT,
            F.expr(SERVICE_KEY).alias("service"),
            "servicio_nombre",
            "capacidad_cantidad",
        )
        return with_running_totals(records, [NIT, "service"], records_ever=F.count("*"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        batch_totals = batch.groupBy(NIT, "service").agg(
            F.min("servicio_nombre").alias("spelling"),
            F.sum("capacidad_cantidad").alias("units"),
            F.expr(
                "bigint(count_if(records_ever IS NULL) = max(records_ever)) AS is_new"
            ),
        )
        with cached(batch_totals) as provider_services:
            enriched = null_safe_join(provider_services, self._places, [NIT])
            totals = (
                self._totals.read()
                .union(enriched.select(*self._GROUP, "spelling", "units", "is_new"))
                .groupBy(*self._GROUP)
                .agg(
                    F.min("tipo_servicio").alias("tipo_servicio"),
                    F.sum("total_unidades_disponibles").alias(
                        "total_unidades_disponibles"
                    ),
                    F.sum("numero_ips_reportando").alias("numero_ips_reportando"),
                )
            )
            self._totals.write(totals, batch_id)

    def result(self) -> DataFrame:
        return self._totals.read().drop("service")


class LateProviderMatch(StreamJob):
    """Matches capacity records with providers that are registered up to ``wait_days`` later.

    Matching only needs each provider's earliest registration time, which is kept in streaming
    state. Each record is assigned a status on arrival. 'INMEDIATO' is final; other records are also
    written to a pending table partitioned by NIT hash bucket. A bucket is reread only when one of
    its providers gets a new earliest registration.
    """

    output_mode = "update"

    # Part of the on-disk partition layout: changing it requires a new location.
    _BUCKETS = 32

    def __init__(
        self, spark: SparkSession, location: str | None = None, wait_days: int = 30
    ):
        super().__init__(spark, location)
        self._wait_days = wait_days
        base_schema = f"{CAPACITY.key} bigint, nit string"
        self._registrations = BatchTable(
            spark,
            f"{self.location}/registrations",
            "nit string, registered timestamp_ntz",
        )
        self._outcomes = BatchTable(
            spark, f"{self.location}/outcomes", f"{base_schema}, estado string"
        )
        self._waiting = BatchTable(
            spark,
            f"{self.location}/waiting",
            f"{base_schema}, fecha_carga timestamp_ntz, bucket int",
            partition_by=["bucket"],
        )

    @staticmethod
    def arrivals(registry: DataFrame, capacity: DataFrame) -> DataFrame:
        """Union the capacity and registry streams. Registry rows have a null capacity id."""
        records = capacity.selectExpr(CAPACITY.key, "nit_ips AS nit", "fecha_carga")
        return union_batches(
            [records, registry.selectExpr("numeroidentificacion AS nit", "fecha_carga")]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_running_totals(
            stream,
            ["nit"],
            registered=self._registration(),
            records_ever=F.count(CAPACITY.key),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.hash("nit"), self._BUCKETS).alias("bucket")
        with cached(batch) as df:
            summary = df.groupBy("nit").agg(
                F.max("registered").alias("registered"),
                (self._registration() == F.max("registered")).alias("moved"),
                (F.count(CAPACITY.key) < F.max("records_ever")).alias("had_records"),
            )
            self._registrations.write(
                summary.filter("moved").select("nit", "registered"), batch_id
            )
            records = df.dropna(subset=CAPACITY.key).select(
                CAPACITY.key, "nit", "fecha_carga"
            )
            outcomes = self._judge(records, summary)
            new_pending = outcomes.filter("estado != 'INMEDIATO'").select(
                *records.columns, bucket
            )
            self._waiting.write(new_pending, batch_id)

            updated = summary.filter("moved AND had_records")
            if buckets := updated.agg(F.collect_set(bucket)).first()[0]:
                pending = self._waiting.read(before=batch_id).filter(
                    F.col("bucket").isin(buckets)
                )
                outcomes = outcomes.union(
                    self._judge(pending.select(*records.columns), updated)
                )
            self._outcomes.write(outcomes.drop("fecha_carga"), batch_id)

    def result(self) -> DataFrame:
        registrations = self._registrations.latest(["nit"])
        outcomes = self._outcomes.latest([CAPACITY.key])
        return lookup_join(outcomes, registrations, ["nit"], [CAPACITY.key]).selectExpr(
            CAPACITY.key,
            "if(estado = 'RECHAZADO', NULL, registered) AS registrado_en",
            "estado",
        )

    @staticmethod
    def _registration() -> Column:
        return F.min(F.when(F.col(CAPACITY.key).isNull(), F.col("fecha_carga")))

    def _judge(self, records: DataFrame, registrations: DataFrame) -> DataFrame:
        deadline = f"fecha_carga + INTERVAL {24 * self._wait_days} HOURS"
        return lookup_join(
            records, registrations, ["nit"], [CAPACITY.key], "inner"
        ).selectExpr(
            *records.columns,
            "CASE WHEN registered <= fecha_carga THEN 'INMEDIATO' "
            f"WHEN registered <= {deadline} THEN 'TARDIO' ELSE 'RECHAZADO' END AS estado",
        )


def stream_fact_routing(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Clean incoming capacity records and route each to the fact table or to quarantine.

    Returns the union of both tables, with ``destino`` set to 'HECHO' or 'RECHAZO'.
    """
    job = FactRouting(providers(read_table(spark, data_dir, REGISTRY)), location)
    return job.catch_up(stream_table(spark, data_dir, CAPACITY))


def stream_provider_dimension(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert incoming registry records into the provider dimension, with stable surrogate keys.

    Attributes come from the provider's record with the lowest id, regardless of arrival order.
    ``registros`` is the provider's record count.
    """
    return ProviderDimension(spark, location).catch_up(
        stream_table(spark, data_dir, REGISTRY)
    )


def stream_capacity_by_municipality(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Incrementally update the capacity summary per municipality from the capacity stream.

    The stored summary always matches ``capacity_by_municipality`` over the records seen so far.
    """
    job = MunicipalitySummary(read_table(spark, data_dir, REGISTRY), location)
    return job.catch_up(stream_table(spark, data_dir, CAPACITY))


def stream_late_provider_match(
    spark: SparkSession, data_dir: str, location: str | None = None, wait_days: int = 30
) -> DataFrame:
    """Match incoming capacity records to providers, allowing for late-arriving registrations.

    A record is 'INMEDIATO' if its provider was registered by the record's load time, 'TARDIO' if
    within ``wait_days`` after it, and 'RECHAZADO' until either condition is met.
    """
    job = LateProviderMatch(spark, location, wait_days)
    registry, capacity = (
        stream_table(spark, data_dir, table) for table in (REGISTRY, CAPACITY)
    )
    return job.catch_up(job.arrivals(registry, capacity))
