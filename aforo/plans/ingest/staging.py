"""Loading a delivery from its landed pages into the staging tables."""

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.errors import EmptyExtract, MissingColumns
from aforo.functions.dates import timestamp_literal
from aforo.operators.conform import conform_to_schema
from aforo.operators.dedup import drop_duplicate_rows
from aforo.operators.ordering import highest, add_row_numbers
from aforo.period import RUN_TIME
from aforo.schemas import (
    CAPACITY,
    CAPACITY_DATASET,
    REGISTRY_DATASET,
    RESPONSES,
    Dataset,
)
from aforo.session import run_concurrently
from aforo.sinks.audit import AuditLog
from aforo.sinks.scratch import materialize_with_metrics
from aforo.sinks.warehouse import Warehouse
from aforo.sources.pages import CompletePages, record_columns
from aforo.sources.tables import read_table

log = logging.getLogger(__name__)


class Delivery:
    """The complete downloads of the given datasets.

    Record counts and available columns come from the page index, so an invalid delivery is
    rejected before any table is modified.
    """

    def __init__(self, responses: DataFrame, datasets: Sequence[Dataset]):
        names = [dataset.name for dataset in datasets]
        # Per-dataset metrics, collected while writing the index. Bit i marks column i as present.
        metrics = {}
        for dataset in datasets:
            dataset_filter = f"dataset = '{dataset.name}'"
            bitmask_sql = " + ".join(
                f"if(array_contains(fields, '{name}'), {1 << bit}L, 0L)"
                for bit, name in enumerate(dataset.columns)
            )
            metrics[f"{dataset.name}_records"] = F.expr(
                f"sum(if({dataset_filter}, records, 0))"
            )
            metrics[f"{dataset.name}_columns"] = F.expr(
                f"bit_or(if({dataset_filter}, {bitmask_sql}, 0))"
            )
        self._pages = CompletePages.of(
            responses.filter(F.col("dataset").isin(names)), **metrics
        )

    def size(self, dataset: Dataset) -> int:
        """Return the record count, or raise ``EmptyExtract`` if the dataset is empty."""
        if not (record_count := self._pages.totals[f"{dataset.name}_records"]):
            raise EmptyExtract(
                f"No complete download of dataset '{dataset.name}' has records"
            )
        return record_count

    def rows(self, dataset: Dataset, run_time: datetime) -> DataFrame:
        """Return the dataset in its staging schema; raise if a column is absent from all rows."""
        self.size(dataset)
        column_mask = self._pages.totals[f"{dataset.name}_columns"]
        if missing := [
            name
            for bit, name in enumerate(dataset.columns)
            if not column_mask >> bit & 1
        ]:
            raise MissingColumns(dataset.table_name, missing)
        records = self._pages.of_dataset(dataset.name).records()
        column_exprs = record_columns(dataset.columns)
        projected = records.selectExpr(f"ordinal AS {dataset.id_column}", *column_exprs)
        return projected.withColumn("fecha_carga", timestamp_literal(run_time))


class AppendReport(NamedTuple):
    added: int
    duplicates: int
    stored: int


def stage_dataset(
    warehouse: Warehouse,
    audit: AuditLog,
    delivery: Delivery,
    dataset: Dataset,
    run_time: datetime,
) -> None:
    """Overwrite a dataset's staging table with the delivery, verify it and log the step."""
    rows = delivery.rows(dataset, run_time)
    audit.step(
        dataset.table_name,
        warehouse.replace(dataset.table, rows, delivery.size(dataset)),
    )


def append_batch(
    warehouse: Warehouse,
    dataset: Dataset,
    batch: DataFrame,
    drop_duplicates: bool = False,
) -> AppendReport:
    """Append rows to a staging table in id order, renumbered to follow its maximum id."""
    table = dataset.table
    conformed, input_metrics = materialize_with_metrics(
        conform_to_schema(batch, table.name, table.columns), n=F.count("*")
    )
    if drop_duplicates:
        conformed = drop_duplicate_rows(conformed, table.key)
    next_id = highest(warehouse.read(table), table.key) + 1
    numbered = add_row_numbers(
        conformed.withColumnRenamed(table.key, "ordinal"), "ordinal", table.key, next_id
    )
    added_count, stored_count = warehouse.append(table, numbered.drop("ordinal"))
    log.info(
        "Left out %d duplicates of the batch for %s",
        input_metrics["n"] - added_count,
        table.name,
    )
    return AppendReport(added_count, input_metrics["n"] - added_count, stored_count)


def read_landed_capacity(
    spark: SparkSession, data_dir: str, run_time: datetime
) -> DataFrame:
    """Return the landed capacity delivery as validated staging rows, without storing them."""
    delivery = Delivery(read_table(spark, data_dir, RESPONSES), [CAPACITY_DATASET])
    return delivery.rows(CAPACITY_DATASET, run_time)


def _stage_landed(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    location: str | None,
    run_time: datetime,
) -> DataFrame:
    warehouse = Warehouse.open(spark, location)
    audit, delivery = run_concurrently(
        spark,
        lambda: AuditLog(warehouse),
        lambda: Delivery(read_table(spark, data_dir, RESPONSES), [dataset]),
    )
    stage_dataset(warehouse, audit, delivery, dataset, run_time)
    return warehouse.read(dataset.table)


def stage_registry(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Overwrite the staged registry with the landed delivery.

    Values are stored as raw strings, and duplicates are kept. A delivery that is empty or missing
    a source column is rejected, leaving the table unchanged.
    """
    return _stage_landed(spark, data_dir, REGISTRY_DATASET, location, run_time)


def stage_capacity(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Overwrite the staged capacity records with the landed delivery.

    Values are stored as raw strings, and duplicates are kept. A delivery that is empty or missing
    a source column is rejected, leaving the table unchanged.
    """
    return _stage_landed(spark, data_dir, CAPACITY_DATASET, location, run_time)


def load_append(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Append the landed capacity delivery to the staged records, dropping exact duplicates.

    Rows are deduplicated within the delivery only, not against the table. The dropped and stored
    row counts are logged, and the full stored table is returned.
    """
    warehouse = Warehouse.open(spark, location)
    batch, _ = run_concurrently(
        spark,
        lambda: read_landed_capacity(spark, data_dir, run_time),
        lambda: warehouse.start_from(CAPACITY, read_table(spark, data_dir, CAPACITY)),
    )
    append_batch(warehouse, CAPACITY_DATASET, batch, drop_duplicates=True)
    return warehouse.read(CAPACITY)
