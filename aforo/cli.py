"""Command-line interface to download source data, refresh or audit a warehouse, or run a job."""

import argparse
import inspect
import logging
import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from types import UnionType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from aforo.catalog import Job, discover_jobs, summary
from aforo.errors import LoadError
from aforo.plans.model.dictionary import describe_warehouse
from aforo.plans.model.views import create_views
from aforo.plans.quality.integrity import audit_warehouse
from aforo.plans.warehouse.core import core_refresh, publish_model_to_database
from aforo.plans.warehouse.runs import full_refresh, refresh_from_source
from aforo.schemas import CAPACITY_DATASET, REGISTRY_DATASET, Dataset
from aforo.session import open_session
from aforo.sinks.audit import ABORTED
from aforo.sinks.scratch import discard_materialized
from aforo.sinks.warehouse import Warehouse
from aforo.sources.download import DEFAULT_PAGING, land_delivery
from aforo.sources.endpoint import Endpoint, HttpEndpoint, PagingConfig

log = logging.getLogger(__name__)

TOKEN_ENV_VAR = "AFORO_APP_TOKEN"

# These jobs report failures as status rows for the audit trail instead of raising.
_JOBS_REPORTING_STATUS = (full_refresh, core_refresh, publish_model_to_database)
_OPTION_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if the load or audit failed."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("aforo").setLevel(logging.INFO)
    try:
        return options.pop("command")(**options)
    except LoadError as error:
        log.error("%s", error)
        return 1


def _endpoints(registry_url: str, capacity_url: str) -> dict[Dataset, Endpoint]:
    token = os.environ.get(TOKEN_ENV_VAR)
    headers = {"X-App-Token": token} if token else {}
    urls = {REGISTRY_DATASET: registry_url, CAPACITY_DATASET: capacity_url}
    return {dataset: HttpEndpoint(url, headers) for dataset, url in urls.items()}


def _download(data: str, registry_url: str, capacity_url: str, **paging: float) -> int:
    land_delivery(
        open_session(),
        _endpoints(registry_url, capacity_url),
        data,
        PagingConfig(**paging),
    )
    return 0


def _sync(warehouse: str, registry_url: str, capacity_url: str, **paging: float) -> int:
    with _managed_session() as spark:
        endpoints = _endpoints(registry_url, capacity_url)
        result_df = refresh_from_source(
            Warehouse(spark, warehouse), endpoints, PagingConfig(**paging)
        )
        _write_or_show(result_df, None)
        return int(_has_aborted_status(result_df))


def _audit(warehouse: str, output: str | None) -> int:
    with _managed_session() as spark:
        findings_df, passed = audit_warehouse(spark, warehouse)
        _write_or_show(findings_df, output)
        return int(not passed)


def _refresh(data: str, warehouse: str) -> int:
    return _run_job(full_refresh, data, output=None, location=warehouse)


def _dictionary(warehouse: str, output: str | None) -> int:
    target_warehouse = Warehouse(open_session(), warehouse)
    create_views(target_warehouse)
    _write_or_show(describe_warehouse(target_warehouse), output)
    return 0


def _run_job(job: Job, data: str, output: str | None, **parameters: object) -> int:
    with _managed_session() as spark:
        result_df = job(spark, data, **parameters)
        _write_or_show(result_df, output)
        return int(job in _JOBS_REPORTING_STATUS and _has_aborted_status(result_df))


@contextmanager
def _managed_session() -> Iterator[SparkSession]:
    spark = open_session()
    try:
        yield spark
    finally:
        discard_materialized(spark)


def _has_aborted_status(rows: DataFrame) -> bool:
    return not rows.filter(rows.estado == ABORTED).isEmpty()


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(50, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    data = argparse.ArgumentParser(add_help=False)
    data.add_argument("--data", required=True, help="folder of <table>.parquet inputs")
    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument("--warehouse", required=True, help="folder of the warehouse")
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output", help="new Parquet folder for the result; else 50 rows are shown"
    )
    source = argparse.ArgumentParser(add_help=False)
    source.add_argument("--registry-url", required=True)
    source.add_argument("--capacity-url", required=True)
    for name, default in DEFAULT_PAGING._asdict().items():
        _add_option(source, name, type(default), default)

    parser = argparse.ArgumentParser(prog="aforo", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    commands.add_parser(
        "sync",
        parents=[source, warehouse],
        help="download and refresh in one audited run",
    ).set_defaults(command=_sync)
    commands.add_parser(
        "download",
        parents=[source, data],
        help="land both datasets in --data, or finish doing so",
    ).set_defaults(command=_download)
    commands.add_parser(
        "audit",
        parents=[warehouse, output],
        help="list what is wrong with a stored warehouse",
    ).set_defaults(command=_audit)
    commands.add_parser(
        "refresh",
        parents=[data, warehouse],
        help="load a landed delivery into a warehouse",
    ).set_defaults(command=_refresh)
    commands.add_parser(
        "dictionary",
        parents=[warehouse, output],
        help="describe a warehouse's core columns",
    ).set_defaults(command=_dictionary)

    run_parser = commands.add_parser("run", help="run one job")
    job_subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        job_parser = job_subparsers.add_parser(
            name, parents=[data, output], help=summary(job), description=job.__doc__
        )
        job_parser.set_defaults(command=_run_job, job=job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            arg_type = parameter.annotation
            arg_type = (
                get_args(arg_type)[0] if isinstance(arg_type, UnionType) else arg_type
            )
            if arg_type in _OPTION_PARSERS:
                _add_option(job_parser, parameter.name, arg_type, parameter.default)
    return parser


def _add_option(
    parser: argparse.ArgumentParser, name: str, arg_type: type, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    parser.add_argument(
        flag,
        type=_OPTION_PARSERS[arg_type],
        default=default,
        help=f"default: {default}",
    )
