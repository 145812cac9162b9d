"""The ``staging`` and ``core`` schemas, as Parquet tables in Spark's catalog."""

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aforo.errors import CountMismatch
from aforo.operators.conform import conform_to_schema
from aforo.schemas import CORE, Table
from aforo.session import run_concurrently
from aforo.sinks.files import Location
from aforo.sinks.scratch import scratch_path
from aforo.sources.tables import LoadMarker, table_path

log = logging.getLogger(__name__)

_MODEL_STATE_FILE = "_MODEL_STATE"
_REFRESHING, _COMPLETE = "refreshing", "complete"


class AppendResult(NamedTuple):
    added: int
    stored: int


class Warehouse:
    """Manages tables under ``<location>/<layer>/``, so each layer is a valid data directory.

    Tables are registered on first use, on top of any existing files. This lets a session without
    a persistent catalog reuse an existing warehouse. ``prefix`` is prepended to both schema names
    so that multiple warehouses can share a catalog.
    """

    def __init__(self, spark: SparkSession, location: str, prefix: str = ""):
        self.spark = spark
        self.location = str(Location(spark, location))
        self.prefix = prefix
        self._layers: set[str] = set()
        self._tables: set[Table] = set()

    @classmethod
    def open(cls, spark: SparkSession, location: str | None = None) -> "Warehouse":
        """Open the warehouse at ``location``, or create one in the shared scratch directory."""
        if location is not None:
            return cls(spark, location)
        return cls(
            spark, scratch_path(spark, "warehouse"), prefix=f"run_{uuid4().hex[:12]}_"
        )

    def schema(self, layer: str) -> str:
        """Return the layer's schema name, creating the schema if it does not exist."""
        name = f"{self.prefix}{layer}"
        path = self.folder(layer)
        if layer not in self._layers:
            if not self.spark.catalog.databaseExists(name):
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_sql_string(path)}"
                )
            elif (existing_path := self._folder_of(name)) != path:
                raise ValueError(
                    f"Schema {name} already lies at {existing_path}; choose another prefix"
                )
            self._layers.add(layer)
        return name

    def name(self, table: Table) -> str:
        """Return the qualified table name, creating the table with types and comments if needed."""
        name = f"{self.schema(table.layer)}.{table.name}"
        if table not in self._tables:
            path = table_path(self.folder(table.layer), table)
            Location(self.spark, path).make_folder()
            columns_ddl = ", ".join(
                f"{field.name} {field.sql_type}{_comment_clause(field.description)}"
                for field in table.fields
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet"
                f"{_comment_clause(table.description)} LOCATION {_quote_sql_string(path)}"
            )
            self._tables.add(table)
        return name

    def folder(self, layer: str) -> str:
        return f"{self.location}/{layer}"

    def mark(self, table: Table) -> LoadMarker:
        return LoadMarker(self.spark, self.folder(table.layer), table)

    def read(self, table: Table) -> DataFrame:
        """Read the table. Raise ``IncompleteTable`` if its last load did not finish."""
        self.mark(table).last_load()
        return self._stored(table)

    def recreate(self, table: Table) -> None:
        """Drop the table and recreate it empty, with its declared schema."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.schema(table.layer)}.{table.name}")
        self._tables.discard(table)
        if not (self._stored(table).isEmpty() and self.mark(table).is_whole()):
            self.replace(table, self.spark.createDataFrame([], table.schema).limit(0))

    def replace(
        self, table: Table, rows: DataFrame, expected_count: int | None = None
    ) -> int:
        """Overwrite the table's data, keep its definition, and return the verified row count.

        The table stays marked as incomplete, and cannot be read, until its row count matches both
        the number of rows written and ``expected_count``, if given.
        """
        conformed_df = conform_to_schema(rows, table.name, table.columns)
        marker = self.mark(table)
        marker.begin()
        written_count = self.insert(table, conformed_df, overwrite=True)
        stored_count = self._stored(table).count()
        if mismatched_counts := {written_count, expected_count} - {None, stored_count}:
            raise CountMismatch(table.name, mismatched_counts.pop(), stored_count)
        marker.finish()
        log.info("Replaced %s with %d rows", table.name, stored_count)
        return stored_count

    def replace_together(self, tables: Mapping[Table, DataFrame]) -> dict[Table, int]:
        """Run ``replace`` concurrently on tables that do not depend on each other."""
        for table in tables:
            self.name(table)
        loads = (partial(self.replace, table, df) for table, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *loads), strict=True))

    def append(self, table: Table, rows: DataFrame) -> AppendResult:
        """Append the rows and return the appended and total row counts."""
        marker = self.mark(table)
        marker.last_load()
        result = AppendResult(self.insert(table, rows), self._stored(table).count())
        marker.finish()
        log.info(
            "Added %d rows to %s, which now has %d",
            result.added,
            table.name,
            result.stored,
        )
        return result

    def insert(self, table: Table, rows: DataFrame, overwrite: bool = False) -> int:
        """Conform the rows to the table's schema, insert them, and return the number written."""
        observation = Observation()
        conformed_df = conform_to_schema(rows, table.name, table.columns).observe(
            observation, F.count("*").alias("n")
        )
        conformed_df.write.insertInto(self.name(table), overwrite=overwrite)
        return observation.get["n"]

    def start_from(self, table: Table, rows: DataFrame) -> None:
        """Seed the table with existing data, unless it already has rows in this warehouse."""
        if self.read(table).isEmpty():
            self.insert(table, rows)

    def mark_model(self, complete: bool) -> None:
        self._model_state().write_text(_COMPLETE if complete else _REFRESHING)

    def model_is_complete(self) -> bool:
        """Return whether the last refresh wrote every table. Readers should wait until it has."""
        return self._model_state().read_text() == _COMPLETE

    def _stored(self, table: Table) -> DataFrame:
        return self.spark.table(self.name(table))

    def _model_state(self) -> Location:
        return Location(self.spark, f"{self.location}/{CORE}/{_MODEL_STATE_FILE}")

    def _folder_of(self, schema: str) -> str:
        uri = self.spark.catalog.getDatabase(schema).locationUri
        return str(Location(self.spark, unquote(uri)))


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _comment_clause(description: str | None) -> str:
    return f" COMMENT {_quote_sql_string(description)}" if description else ""
