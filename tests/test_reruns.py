"""Test that stateful jobs can be interrupted or rerun without losing or duplicating rows."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from aforo.plans.history.merges import current_capacity_merge, provider_upsert
from aforo.plans.ingest.exports import audit_log_export
from aforo.plans.model.dimensions import providers
from aforo.plans.quality.archived_rejects import (
    RECOVERED_FACTS,
    PENDING_REJECTS,
    reject_replay,
)
from aforo.plans.reports.booked import capacity_detail
from aforo.plans.warehouse.incremental import IncrementalFacts
from aforo.schemas import AUDIT_LOG, CAPACITY, REGISTRY, REJECT_ARCHIVE
from aforo.sinks.restartable import SnapshotTable
from aforo.sinks.warehouse import Warehouse
from aforo.sources.tables import read_table
from tests import golden
from tests.support import LANDED_AT, add_rows, collect_sorted_tuples


def test_failed_write_preserves_current_version(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    table.write(spark.range(1))
    table.write(table.read().union(spark.range(1, 2)))
    with pytest.raises(PySparkException):
        table.write(
            table.read().select(F.raise_error("stopped").cast("bigint").alias("id"))
        )
    table.write(spark.range(9), version=1)
    assert (table.version(), collect_sorted_tuples(table.read())) == (1, [(0,), (1,)])


@pytest.mark.parametrize("merge", [provider_upsert, current_capacity_merge])
def test_merge_is_idempotent(spark, sample_dir, tmp_path, merge):
    first_run_rows = collect_sorted_tuples(
        merge(spark, sample_dir, str(tmp_path)).drop("accion")
    )
    rerun_df = merge(spark, sample_dir, str(tmp_path))
    assert collect_sorted_tuples(rerun_df.drop("accion")) == first_run_rows
    assert rerun_df.filter("accion = 'NUEVO'").isEmpty()


def test_reject_replay_is_idempotent(spark, sample_dir, location):
    for _ in range(2):
        recovered_df = reject_replay(spark, sample_dir, location).filter(
            "estado = 'RECUPERADO'"
        )
    warehouse = Warehouse(spark, location)
    loaded_ids, pending_ids = (
        collect_sorted_tuples(warehouse.read(t), "rechazo_id")
        for t in (RECOVERED_FACTS, PENDING_REJECTS)
    )
    assert loaded_ids and loaded_ids == collect_sorted_tuples(
        recovered_df, "rechazo_id"
    )
    assert sorted(loaded_ids + pending_ids) == collect_sorted_tuples(
        read_table(spark, sample_dir, REJECT_ARCHIVE), "rechazo_id"
    )


@pytest.mark.parametrize("landed", [LANDED_AT, datetime(2020, 1, 1)])
def test_batch_with_old_load_timestamp_is_loaded_once(spark, tmp_path, landed):
    data_dir = golden.staged(tmp_path)
    fact_table = IncrementalFacts(Warehouse.open(spark))
    providers_df = providers(read_table(spark, data_dir, REGISTRY))
    fact_table.load(read_table(spark, data_dir, CAPACITY), providers_df)
    renumbered_records = enumerate(golden.CAPACITY_RECORDS, -20)
    late_batch = [
        {**row, CAPACITY.key: n, "fecha_carga": landed} for n, row in renumbered_records
    ]
    add_rows(tmp_path, CAPACITY, late_batch)
    capacity_df = read_table(spark, data_dir, CAPACITY)
    for _ in range(2):
        fact_table.load(capacity_df, providers_df)
    facts, rejects = (
        collect_sorted_tuples(df, CAPACITY.key)
        for df in (fact_table.read(), fact_table.rejects.read())
    )
    assert len(facts) == 10 and sorted(facts + rejects) == collect_sorted_tuples(
        capacity_df, CAPACITY.key
    )
    assert fact_table.progress()[0] == 2


def test_extract_overwrites_previous_output_and_is_partitioned_by_department(
    spark, sample_dir, tmp_path
):
    capacity_detail(spark, sample_dir, str(tmp_path))
    extract_df = capacity_detail(spark, golden.staged(tmp_path), str(tmp_path))
    partition_dirs = {Path(file).parent.name for file in extract_df.inputFiles()}
    assert partition_dirs == {"departamento_codigo=05", "departamento_codigo=11"}
    assert extract_df.filter("departamento_codigo = '05'").count() == 3


def test_export_overwrites_previous_output(spark, sample_dir, awkward_dir, tmp_path):
    audit_log_export(spark, awkward_dir, str(tmp_path))
    exported_df = audit_log_export(spark, sample_dir, str(tmp_path))
    assert collect_sorted_tuples(exported_df, "log_id") == collect_sorted_tuples(
        read_table(spark, sample_dir, AUDIT_LOG), "log_id"
    )
