"""Delimited text jobs: loading capacity exports and exporting the audit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.functions.csv_text import is_well_formed, split_fields
from aforo.operators.conform import union_batches
from aforo.schemas import AUDIT_LOG, CAPACITY_DATASET, CSV_LINES, Field, Table
from aforo.sinks.audit import read_export, write_export
from aforo.sinks.scratch import scratch_path
from aforo.sinks.warehouse import Warehouse
from aforo.sources.tables import read_table

LINE_KEY = ["file_id", "line_no"]
CSV_RECORDS = Table(
    "stg_ciips_csv",
    (*CSV_LINES.fields[:2], *(Field(name) for name in CAPACITY_DATASET.columns)),
)
CSV_QUARANTINE = Table("stg_ciips_csv_rechazos", CSV_LINES.fields)


def parse_csv_lines(
    lines: DataFrame, columns: tuple[str, ...]
) -> tuple[DataFrame, DataFrame]:
    """Return the valid lines parsed into string ``columns``, and the malformed lines unchanged.

    Headers and empty lines are skipped, and redelivered lines are deduplicated.
    """
    data_lines = lines.filter(
        (F.col("line_no") > 1) & (F.col("line_text") != "")
    ).distinct()
    is_valid = is_well_formed("line_text", len(columns))
    parsed = data_lines.filter(is_valid).select(
        *LINE_KEY, split_fields("line_text").alias("fields")
    )
    field_exprs = (
        f"fields[{position}] AS `{name}`" for position, name in enumerate(columns)
    )
    return parsed.selectExpr(*LINE_KEY, *field_exprs), data_lines.filter(~is_valid)


def csv_extract_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stage the lines of CSV capacity exports, and quarantine the malformed ones.

    Returns one row per file and line, read back from both tables. When ``valida`` is false, the
    fields are null and the raw line is kept in the quarantine table.
    """
    columns = CAPACITY_DATASET.columns
    records, malformed = parse_csv_lines(
        read_table(spark, data_dir, CSV_LINES), columns
    )
    warehouse = Warehouse.open(spark, location)
    warehouse.replace_together({CSV_RECORDS: records, CSV_QUARANTINE: malformed})
    stored = union_batches(
        warehouse.read(table).withColumn("valida", F.lit(table is CSV_RECORDS))
        for table in (CSV_RECORDS, CSV_QUARANTINE)
    )
    return stored.selectExpr(*LINE_KEY, "valida", *columns)


def audit_log_export(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export the audit log as semicolon-separated text, and return the rows read back from it.

    Timestamps are truncated to milliseconds, and an empty or 'None' message is read back as null.
    Everything else round-trips, including delimiters, quotes and line breaks in messages.
    """
    export_dir = location or scratch_path(spark, "export")
    write_export(read_table(spark, data_dir, AUDIT_LOG), export_dir)
    return read_export(spark, export_dir)
