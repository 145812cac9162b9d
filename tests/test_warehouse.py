"""End-to-end tests on a persisted warehouse: results, validation, restarts and the audit log."""

from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from aforo.errors import EmptyExtract, MissingColumns
from aforo.plans.ingest.staging import append_batch, stage_capacity
from aforo.plans.model.facts import quarantine_rejects
from aforo.plans.warehouse import runs
from aforo.schemas import (
    AUDIT_LOG,
    CAPACITY,
    CAPACITY_DATASET,
    FACTS,
    REGISTRY,
    REJECTS,
)
from aforo.sinks.warehouse import Warehouse
from aforo.sources.tables import read_table
from tests import golden
from tests.golden import CAPACITY_RECORDS, REGISTRY_RECORDS
from tests.support import collect_sorted_tuples

PREVIOUS_RUN_LOG = {
    "log_id": 40,
    "tabla_destino": "PIPELINE_GLOBAL",
    "estado": "EXITOSO",
}


@pytest.fixture(scope="module")
def golden_dir(tmp_path_factory):
    return golden.staged(tmp_path_factory.mktemp("golden"))


@pytest.mark.parametrize(
    ("delivery", "finished_steps", "reason"),
    [
        ({"capacity": []}, 0, "ciips"),
        ({"without": "fuente"}, 1, "fuente"),
        (
            {"registry": [*REGISTRY_RECORDS, {"municipiosede": None}]},
            2,
            "municipio_codigo",
        ),
    ],
)
def test_failed_refresh_logs_only_finished_steps_and_failure(
    spark, tmp_path, location, delivery, finished_steps, reason
):
    log_rows = collect_sorted_tuples(
        runs.full_refresh(spark, golden.landed(tmp_path, **delivery), location)
    )
    assert [row[-2] for row in log_rows] == ["EXITOSO"] * finished_steps + ["FALLIDO"]
    assert reason in log_rows[-1][-1]
    assert spark.table("core.dim_departamento").isEmpty()
    assert not Warehouse(spark, location).model_is_complete()


def test_run_without_rejects_clears_previous_rejects(
    spark, tmp_path, golden_dir, location
):
    assert quarantine_rejects(spark, golden_dir, location).count() == 4
    valid_dir = golden.staged(tmp_path, capacity=CAPACITY_RECORDS[:5])
    assert quarantine_rejects(spark, valid_dir, location).isEmpty()


def test_integer_overflow_preserves_stored_rejects(
    spark, tmp_path, golden_dir, location
):
    stored_rows = collect_sorted_tuples(quarantine_rejects(spark, golden_dir, location))
    record = {"nit_ips": "999", "num_cantidad_capacidad_instalada": "1e10"}
    with pytest.raises(SparkRuntimeException, match="32-bit"):
        quarantine_rejects(spark, golden.staged(tmp_path, capacity=[record]), location)
    assert collect_sorted_tuples(spark.table("staging.stg_rechazos")) == stored_rows


def test_warehouses_cannot_share_schema_names(spark, tmp_path, location):
    Warehouse(spark, location).name(FACTS)
    with pytest.raises(ValueError, match="prefix"):
        Warehouse(spark, str(tmp_path / "other")).name(FACTS)


def test_invalid_extract_leaves_staging_unchanged(spark, tmp_path, location):
    valid_dir = golden.landed(tmp_path / "good")
    stored_rows = collect_sorted_tuples(stage_capacity(spark, valid_dir, location))
    with pytest.raises(EmptyExtract):
        stage_capacity(spark, golden.landed(tmp_path / "empty", capacity=[]), location)
    with pytest.raises(MissingColumns, match="gerente"):
        stage_capacity(
            spark, golden.landed(tmp_path / "narrow", without="gerente"), location
        )
    assert (
        collect_sorted_tuples(Warehouse(spark, location).read(CAPACITY)) == stored_rows
    )
    assert (
        collect_sorted_tuples(stage_capacity(spark, valid_dir, location)) == stored_rows
    )
    assert collect_sorted_tuples(
        spark.table("staging.etl_log"), "log_id", "registros_leidos"
    ) == [(1, 9), (2, 9)]


def test_append_batch_reports_duplicates_and_continues_id_sequence(spark, tmp_path):
    data_dir = golden.staged(tmp_path, capacity=CAPACITY_RECORDS[:2] * 2)
    batch_df = read_table(spark, data_dir, CAPACITY).withColumn("extra", F.lit(1))
    warehouse = Warehouse.open(spark)
    assert append_batch(warehouse, CAPACITY_DATASET, batch_df) == (4, 0, 4)
    assert append_batch(
        warehouse, CAPACITY_DATASET, batch_df, drop_duplicates=True
    ) == (2, 2, 6)
    stored_rows = collect_sorted_tuples(
        warehouse.read(CAPACITY),
        CAPACITY.key,
        "num_cantidad_capacidad_instalada",
        "fecha_carga",
    )
    assert stored_rows[4:] == [
        (5, "10", datetime(2026, 1, 1)),
        (6, "3.9", datetime(2026, 1, 1)),
    ]
    with pytest.raises(MissingColumns):
        append_batch(warehouse, CAPACITY_DATASET, batch_df.drop("email"))
