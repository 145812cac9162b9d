"""Test auditing a persisted warehouse and archiving the data a refresh overwrites."""

from datetime import date

import pytest
from aforo.cli import main
from aforo.plans.quality.checks import quality_report
from aforo.plans.quality.integrity import audit_warehouse
from aforo.plans.warehouse.archive import archive_current_load
from aforo.plans.warehouse.runs import full_refresh
from aforo.schemas import EXTRACTS, FACTS, PROVIDERS, REGISTRY, REJECT_ARCHIVE
from aforo.sinks.scratch import materialize
from aforo.sinks.warehouse import Warehouse
from aforo.sources.tables import read_table
from tests import golden
from tests.support import collect_sorted_tuples

HISTORY_JOBS = (
    "rejection_summary reject_replay recurring_rejects registry_diff provider_history "
    "provider_upsert provider_succession capacity_as_of_provider check_constraints"
).split()


def test_audit_detects_and_reports_integrity_violations(
    spark, tmp_path, location, monkeypatch
):
    monkeypatch.setattr("aforo.cli.open_session", lambda: spark)
    full_refresh(spark, golden.landed(tmp_path), location)
    assert main(["audit", "--warehouse", location]) == 0

    warehouse = Warehouse(spark, location)
    fact_df = materialize(warehouse.read(FACTS).filter("capacidad_id = 1"))
    warehouse.append(FACTS, fact_df.replace(1, 99, "capacidad_id"))
    findings_df, passed = audit_warehouse(spark, location)
    assert passed
    assert collect_sorted_tuples(findings_df, "regla", "hallazgos", "estado") == [
        ("BALANCE", -1, "WARNING")
    ]

    warehouse.append(FACTS, fact_df)
    remaining_providers_df = warehouse.read(PROVIDERS).filter("prestador_id != 3")
    warehouse.replace(
        PROVIDERS,
        materialize(remaining_providers_df.replace({"NO REPORTA": None, "5001": None})),
    )
    assert collect_sorted_tuples(audit_warehouse(spark, location).findings) == [
        ("dim_prestador", "HUERFANO", None, 1, "FAILED"),
        ("dim_prestador", "NOMBRE_NULO", "2", 1, "FAILED"),
        ("fact_capacidad_instalada", "DUPLICADO", "1", 2, "FAILED"),
        ("fact_capacidad_instalada", "HUERFANO", "3", 2, "FAILED"),
        ("stg_ciips_capacidad_instalada", "BALANCE", None, -2, "WARNING"),
    ]
    assert main(["audit", "--warehouse", location]) == 1
    report_df = quality_report(spark, f"{location}/staging", location)
    assert [row[1:3] for row in collect_sorted_tuples(report_df)] == [
        (2, "FAILED"),
        (1, "FAILED"),
        (-2, "WARNING"),
    ]


def test_interrupted_archiving_resumes_without_duplicates(spark, tmp_path, monkeypatch):
    warehouse = Warehouse.open(spark)
    registry_df = read_table(spark, golden.staged(tmp_path), REGISTRY)
    warehouse.replace(REGISTRY, registry_df)

    def insert_half_then_fail(table, df, original_insert=warehouse.insert):
        original_insert(table, df.filter("extract_row_id % 2 = 0"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "insert", insert_half_then_fail)
        archive_current_load(warehouse, date(2025, 1, 1))
    archive_current_load(warehouse, date(2025, 1, 2))
    warehouse.replace(REGISTRY, registry_df.limit(1))
    archive_current_load(warehouse, date(2025, 1, 3))
    extract_days = collect_sorted_tuples(
        warehouse.read(EXTRACTS).selectExpr(EXTRACTS.key, "day(extract_date)")
    )
    assert extract_days == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 3)]
    assert warehouse.read(REJECT_ARCHIVE).isEmpty()
