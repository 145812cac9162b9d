"""Read tables stored at ``<data_dir>/<name>.parquet``, either a single file or a directory."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from aforo.errors import EmptyExtract, IncompleteTable
from aforo.schemas import Table
from aforo.sinks.files import Location

FULL, SAMPLE = "full", "sample"
SAMPLE_RECORDS = 1000

# By default, a file stream skips files that are a week older than the newest it has seen.
_UNLIMITED_FILE_AGE = "365000d"


def table_path(data_dir: str, table: Table) -> str:
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


class LoadMarker:
    """A marker file next to a table that holds its last load id or flags an unfinished load.

    Parquet overwrites are not atomic, so a failed write leaves the table empty or partial.
    The marker prevents readers from treating such a table as complete.
    """

    _UNFINISHED = "unfinished"

    def __init__(self, spark: SparkSession, data_dir: str, table: Table):
        self._table = table
        self._file = Location(spark, f"{str(data_dir).rstrip('/')}/_{table.name}.load")

    def begin(self) -> None:
        self._file.write_text(self._UNFINISHED)

    def finish(self) -> None:
        self._file.write_text(uuid4().hex)

    def is_whole(self) -> bool:
        return self._file.read_text() != self._UNFINISHED

    def last_load(self) -> str:
        """Return an id that changes with each load, or '' if the table was never loaded here."""
        if (load_id := self._file.read_text()) == self._UNFINISHED:
            raise IncompleteTable(self._table.name)
        return load_id


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a fully loaded table with its declared schema, which avoids a schema inference job."""
    LoadMarker(spark, data_dir, table).last_load()
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream a table's existing and new files, regardless of file age."""
    # The file source accepts only directories and globs; a glob also matches a single-file table.
    pattern = f"{str(data_dir).rstrip('/')}/{{{table.name}.parquet}}"
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.schema(table.schema).parquet(pattern)


def check_mode(mode: str) -> None:
    if mode not in (FULL, SAMPLE):
        raise ValueError(f"Unknown extract mode {mode!r}; use {FULL!r} or {SAMPLE!r}")


def extract(
    rows: DataFrame, ordinal_col: str, mode: str = FULL, limit: int = SAMPLE_RECORDS
) -> DataFrame:
    """Return all rows or, in sample mode, the first ``limit`` by the unique ``ordinal_col``.

    Raises ``EmptyExtract`` if there are no rows. The sample's upper bound is computed from
    ``ordinal_col`` alone. Filtering on it allows Parquet predicate pushdown, whereas a sort with a
    limit would read every column of every row.
    """
    check_mode(mode)
    ordinals_df = rows.select(ordinal_col)
    head_df = (
        ordinals_df.orderBy(ordinal_col).limit(limit)
        if mode == SAMPLE
        else ordinals_df.limit(1)
    )
    max_ordinal = head_df.agg({ordinal_col: "max"}).first()[0]
    if max_ordinal is None:
        raise EmptyExtract(f"The {mode} extract has no records")
    return rows.filter(rows[ordinal_col] <= max_ordinal) if mode == SAMPLE else rows
