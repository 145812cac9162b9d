"""Warehouse initialization and the end-to-end refresh, from landed pages to the audit log."""

import logging
from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from aforo.operators.conform import union_batches
from aforo.plans.ingest.staging import Delivery, stage_dataset
from aforo.plans.model.dictionary import TABLE_KIND, VIEW_KIND
from aforo.plans.model.views import create_views
from aforo.plans.quality.checks import run_post_load_checks
from aforo.plans.warehouse.archive import archive_current_load
from aforo.plans.warehouse.core import build_model, store_model
from aforo.schemas import (
    AUDIT_LOG,
    CAPACITY,
    DATASETS,
    FACTS,
    MODEL_TABLES,
    PROVIDERS,
    REGISTRY,
    REJECTS,
    Dataset,
    Table,
)
from aforo.sinks.audit import (
    ABORTED,
    QUALITY_PREFIX,
    SUCCEEDED,
    WITH_WARNINGS,
    AuditLog,
    utc_now,
)
from aforo.sinks.files import Location
from aforo.sinks.warehouse import Warehouse
from aforo.sources.download import DEFAULT_PAGING, land_delivery
from aforo.sources.endpoint import Endpoint, PagingConfig
from aforo.sources.pages import read_for_staging
from aforo.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

_LANDING_DIR = "landing"


def initialize_warehouse(warehouse: Warehouse) -> DataFrame:
    """Create all tables and views, and return a catalog summary of each.

    The model and rejects tables are recreated empty. Staged rows and the audit log are preserved.
    """
    warehouse.mark_model(complete=False)
    for table in MODEL_TABLES:
        warehouse.recreate(table)
    tables = [
        warehouse.name(table)
        for table in (REGISTRY, CAPACITY, AUDIT_LOG, *MODEL_TABLES)
    ]
    views = [
        f"{warehouse.schema(view.layer)}.{view.name}"
        for view in create_views(warehouse)
    ]

    def describe_object(name: str) -> DataFrame:
        df = warehouse.spark.table(name)
        is_view = warehouse.spark.catalog.getTable(name).tableType == VIEW_KIND
        return df.selectExpr(
            f"'{name.removeprefix(warehouse.prefix)}' AS objeto",
            f"'{VIEW_KIND if is_view else TABLE_KIND}' AS tipo_objeto",
            f"{len(df.columns)} AS columnas",
            "count(*) AS filas",
        )

    return union_batches(describe_object(name) for name in [*tables, *views])


def run_refresh(
    warehouse: Warehouse,
    fetch_delivery: Callable[[], str],
    run_time: datetime | None = None,
) -> DataFrame:
    """Stage a delivery, rebuild and validate the model, and return the run's audit rows.

    ``fetch_delivery`` returns the delivery's landing directory. The last audit row holds the run
    status. Any failure, including one in ``fetch_delivery``, is logged there and aborts the run.
    """
    audit = AuditLog(warehouse)
    try:
        _load(warehouse, audit, fetch_delivery(), run_time or utc_now())
        loaded_dfs = (
            warehouse.read(table) for table in (CAPACITY, PROVIDERS, FACTS, REJECTS)
        )
        check_result = run_post_load_checks(*loaded_dfs).first()
    except Exception as error:
        log.exception("The refresh of %s failed", warehouse.location)
        audit.close(ABORTED, str(error) or type(error).__name__)
    else:
        status = SUCCEEDED if check_result.aprobado else WITH_WARNINGS
        audit.close(status, QUALITY_PREFIX + check_result.resumen)
    return audit.rows()


def refresh_from_source(
    warehouse: Warehouse,
    endpoints: Mapping[Dataset, Endpoint],
    paging: PagingConfig = DEFAULT_PAGING,
    run_time: datetime | None = None,
) -> DataFrame:
    """Download from the paginated source, refresh the warehouse and return the run's audit rows.

    Deliveries land in numbered directories under the warehouse's ``landing`` directory. No table is
    modified until both datasets have landed. If the download fails, the next run resumes it in the
    same directory.
    """
    landing_dir = Location(warehouse.spark, warehouse.folder(_LANDING_DIR))
    counter_file = landing_dir / "_DELIVERY"
    delivery_id = int(counter_file.read_text() or 1)

    def fetch_delivery() -> str:
        delivery_dir = str(landing_dir / str(delivery_id))
        land_delivery(warehouse.spark, endpoints, delivery_dir, paging)
        counter_file.write_text(str(delivery_id + 1))
        return delivery_dir

    return run_refresh(warehouse, fetch_delivery, run_time)


def _load(
    warehouse: Warehouse, audit: AuditLog, data_dir: str, run_time: datetime
) -> None:
    def log_step(table: Table, row_count: int) -> None:
        if table in (FACTS, REJECTS):
            audit.step(table.name, row_count)

    create_views(warehouse)
    delivery = Delivery(read_for_staging(warehouse.spark, data_dir), DATASETS)
    # Count both datasets up front to fail fast on an empty one before anything is staged.
    log.info(
        "Delivered records: %s",
        {dataset.name: delivery.size(dataset) for dataset in DATASETS},
    )
    archive_current_load(warehouse, run_time.date())
    for dataset in DATASETS:
        stage_dataset(warehouse, audit, delivery, dataset, run_time)
    model = build_model(warehouse.read(REGISTRY), warehouse.read(CAPACITY), run_time)
    store_model(warehouse, model, log_step)


def open_with_seeded_audit_log(
    spark: SparkSession, data_dir: str, location: str | None
) -> Warehouse:
    """Open a warehouse, seeding its audit log from the data directory if it has none."""
    warehouse = Warehouse.open(spark, location)
    if Location(spark, table_path(data_dir, AUDIT_LOG)).exists():
        warehouse.start_from(AUDIT_LOG, read_table(spark, data_dir, AUDIT_LOG))
    return warehouse


def init_warehouse(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Create the schemas, tables (with descriptions) and views, preserving any existing audit log.

    Returns one row per table and view with its resulting column count (``columnas``) and row count
    (``filas``). Rerunning it truncates the model and rejects tables.
    """
    return initialize_warehouse(open_with_seeded_audit_log(spark, data_dir, location))


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Run the full pipeline from landed pages to quality checks, and return the audit rows.

    The run logs both staging loads, the facts and the rejects, and ends with a 'PIPELINE_GLOBAL'
    row: 'EXITOSO', 'CON_ADVERTENCIAS' if a check failed, or 'FALLIDO' with the error. If the
    warehouse has no audit log, it is seeded with the one in the data directory, if any. The
    existing registry and rejects are archived before they are overwritten.
    """
    warehouse = open_with_seeded_audit_log(spark, data_dir, location)
    return run_refresh(warehouse, lambda: data_dir, run_time)
