"""Helpers for building small test tables and comparing results regardless of row order."""

import io
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aforo.expected_sql import load_expected_sql
from aforo.schemas import Table

LANDED_AT = datetime(2026, 1, 1)
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def create_df(spark: SparkSession, schema: str, values: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in values]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def add_rows(folder: Path, table: Table, records: Iterable[Mapping]) -> None:
    """Append records to a table as a new Parquet file.

    By default, IDs start at 1, ``fecha_carga`` is ``LANDED_AT`` and other columns are null.
    """
    rows = [
        {table.key: row_id, "fecha_carga": LANDED_AT, **record}
        for row_id, record in enumerate(records, 1)
    ]
    add_file(folder, table, pa.Table.from_pylist(rows, to_arrow_schema(table.schema)))


def add_file(folder: Path, table: Table, arrow_table: pa.Table) -> Path:
    file_path = folder / f"{table.name}.parquet" / f"{uuid4().hex}.parquet"
    file_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, file_path)
    return file_path


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = collect_rows(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def run_selected_jobs(
    request: pytest.FixtureRequest, run_job: Callable[[str], object]
) -> dict[str, Future]:
    """Call ``run_job`` with the ``job`` of every selected test that uses the requesting fixture.

    Jobs run concurrently because Spark planning and scheduling dominate runtime on tiny tables.
    """
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    jobs = [test.callspec.params["job"] for test in tests]
    with ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(run_job, job) for job in jobs}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def query_duckdb(sql: str, folder: str | Path) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def expected_rows(name: str, folder: str | Path) -> list[dict]:
    return query_duckdb(load_expected_sql(name), folder)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, including duplicates, with a float tolerance of 1e-9."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    sorted_actual, sorted_expected = (
        sorted(rows, key=lambda row: _sort_key(row.values()))
        for rows in (actual, expected)
    )
    for got, wanted in zip(sorted_actual, sorted_expected):
        assert list(got) == list(wanted)
        assert all(
            map(_values_equal, got.values(), wanted.values())
        ), f"{got} instead of {wanted}"


def _sort_key(values: Iterable) -> list:
    return [(value is not None, value) for value in values]


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
