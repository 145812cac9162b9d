"""Archive the registry and rejects before a refresh overwrites them."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.operators.ordering import highest, add_row_numbers
from aforo.period import AS_OF, RUN_TIME
from aforo.plans.model.facts import (
    rejects,
    cast_capacity_records,
    find_unregistered_records,
)
from aforo.schemas import CAPACITY, EXTRACTS, REGISTRY, REJECT_ARCHIVE, REJECTS, Table
from aforo.session import run_concurrently
from aforo.sinks.files import Location
from aforo.sinks.scratch import materialize
from aforo.sinks.warehouse import Warehouse
from aforo.sources.tables import read_table, read_tables, table_path

HISTORY_TABLE_BY_SOURCE = {REGISTRY: EXTRACTS, REJECTS: REJECT_ARCHIVE}


def archive_current_load(warehouse: Warehouse, extract_date: date) -> None:
    """Append the staged registry and rejects to their history tables, once per load.

    History tables are stored in the staging directory, where downstream jobs read them. A table
    left incomplete by a failed load is skipped; its previous contents were archived before that
    load.
    """
    for table in (*HISTORY_TABLE_BY_SOURCE, *HISTORY_TABLE_BY_SOURCE.values()):
        warehouse.name(table)
    actions = (
        partial(_archive_table, warehouse, table, extract_date)
        for table in HISTORY_TABLE_BY_SOURCE
    )
    run_concurrently(warehouse.spark, *actions)


def _archive_table(warehouse: Warehouse, table: Table, extract_date: date) -> None:
    """Idempotently append a table's current rows to its history table.

    The first new ID is saved before the write, so a retry assigns the same IDs and inserts only
    the missing rows.
    """
    load_marker = warehouse.mark(table)
    history_table = HISTORY_TABLE_BY_SOURCE[table]
    if not load_marker.is_whole() or (source_df := warehouse.read(table)).isEmpty():
        return
    state_file = Location(
        warehouse.spark,
        f"{warehouse.folder(history_table.layer)}/_{history_table.name}.source",
    )
    state = state_file.read_text().split(" ")
    if len(state) != 3 or state[0] != load_marker.last_load():
        next_id = highest(warehouse.read(history_table), history_table.key) + 1
        state = [load_marker.last_load(), str(next_id), extract_date.isoformat()]
        state_file.write_text(" ".join(state))
    first_id = int(state[1])
    archive_date = date.fromisoformat(state[2])

    archive_df = source_df.withColumns(
        {"ordinal": F.col(table.key), "extract_date": F.lit(archive_date)}
    )
    archive_df = archive_df.drop(table.key)
    numbered_df = add_row_numbers(
        archive_df, "ordinal", history_table.key, first_id
    ).select(*history_table.columns)
    existing_df = warehouse.read(history_table).filter(
        F.col(history_table.key) >= first_id
    )
    warehouse.insert(
        history_table, numbered_df.join(existing_df, history_table.key, "left_anti")
    )


def archive_before_refresh(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    extract_date: date = AS_OF,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Archive a warehouse's registry and rejects, and return the rows of both history tables.

    Missing tables are first seeded from the data directory. Archiving then runs twice to simulate
    a restart. Returns one row per ``tabla`` and ``fila_id``, with its date, its site code or reject
    reason (``asunto``) and its tax ID or raw record (``detalle``).
    """
    warehouse = Warehouse.open(spark, location)
    registry, capacity = read_tables(spark, data_dir, REGISTRY, CAPACITY)
    if warehouse.read(REGISTRY).isEmpty():
        unmatched_df = materialize(
            cast_capacity_records(find_unregistered_records(registry, capacity))
        )
        warehouse.start_from(REJECTS, rejects(unmatched_df, run_time))
        warehouse.start_from(REGISTRY, registry)
    for history_table in HISTORY_TABLE_BY_SOURCE.values():
        if Location(spark, table_path(data_dir, history_table)).exists():
            warehouse.start_from(
                history_table, read_table(spark, data_dir, history_table)
            )
    for _ in range(2):
        archive_current_load(warehouse, extract_date)

    output_columns = {
        EXTRACTS: ["extract_date", "codigohabilitacionsede", "numeroidentificacion"],
        REJECT_ARCHIVE: ["date(fecha_rechazo)", "motivo_rechazo", "registro_crudo"],
    }
    registry_history, reject_history = (
        warehouse.read(history_table).selectExpr(
            f"'{history_table.name}'", history_table.key, *columns
        )
        for history_table, columns in output_columns.items()
    )
    return registry_history.union(reject_history).toDF(
        "tabla", "fila_id", "fecha", "asunto", "detalle"
    )
