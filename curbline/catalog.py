"""Catalog of reports runnable by name: public functions whose first parameters are ``spark`` and ``data_dir``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from curbline import jobs, plans, streaming

Report = Callable[..., DataFrame]


def discover_reports() -> dict[str, Report]:
    """Return all reports keyed by name, in module order. Reader functions (``read_*``) are excluded."""
    reports = {}
    for package in (jobs, plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            reports |= {
                name: f
                for name, f in functions
                if f.__module__ == module_info.name and _is_report(f)
            }
    return reports


def get_report_options(report: Report) -> dict[str, object]:
    """Return a report's parameters after ``spark`` and ``data_dir``, mapped to their defaults."""
    return {
        name: parameter.default
        for name, parameter in list(inspect.signature(report).parameters.items())[2:]
    }


def get_report_summary(report: Report) -> str:
    """Return the first line of a report's docstring."""
    return inspect.getdoc(report).splitlines()[0]


def _is_report(function: Callable) -> bool:
    return (
        not function.__name__.startswith(("_", "read_"))
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.Parameter.empty not in get_report_options(function).values()
    )
