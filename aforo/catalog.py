"""Job discovery. A job is a public batch or streaming function that takes ``(spark, data_dir)``."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame

from aforo import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    modules = (
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in walk_packages(package.__path__, f"{package.__name__}.")
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_job(member)
    }


def _is_job(function: Job) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")


def summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]
