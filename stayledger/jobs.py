"""Job discovery. A job is a public function whose first parameters are `spark` and `source`."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from stayledger import models, plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all batch, model and streaming jobs, keyed by name and in module order."""
    jobs = {}
    for package in (plans, models, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(import_module(module_info.name)).items():
                is_local_function = (
                    inspect.isfunction(member) and member.__module__ == module_info.name
                )
                if is_local_function and _is_job(member):
                    jobs[name] = member
    return jobs


def _is_job(func: Callable) -> bool:
    param_names = list(inspect.signature(func).parameters)
    return not func.__name__.startswith("_") and param_names[:2] == ["spark", "source"]
