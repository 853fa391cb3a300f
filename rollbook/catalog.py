"""Job discovery and lookup by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

JOB_PACKAGES = ("reports", "streaming", "models", "recipes")

Job = Callable[..., DataFrame]


def discover_jobs(packages: Sequence[str] = JOB_PACKAGES) -> dict[str, Job]:
    """Return the public functions that take `(spark, data_dir)`, keyed by name. Jobs need no registration."""
    jobs = {}
    for package in (import_module(f"rollbook.{name}") for name in packages):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(import_module(module_info.name)).items():
                if (
                    _is_job(member)
                    and member.__module__ == module_info.name
                    and name[0] != "_"
                ):
                    if jobs.setdefault(name, member) is not member:
                        raise ValueError(f"two jobs are named {name}")
    return jobs


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _is_job(member: object) -> bool:
    parameters = (
        list(inspect.signature(member).parameters) if inspect.isfunction(member) else []
    )
    return parameters[:2] == ["spark", "data_dir"]
