"""Automatic discovery of the library's audits and jobs."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = ("sources", "plans", "jobs", "streaming", "models")


def discover_audits() -> dict[str, Callable[..., DataFrame]]:
    """Find all functions that require only `(spark, source)` and return a DataFrame, keyed by name.

    New audits are picked up without registration.
    """
    audits = {}
    for package in (
        importlib.import_module(f"course_audit.{name}") for name in _PACKAGES
    ):
        for module_info in pkgutil.walk_packages(
            package.__path__, package.__name__ + "."
        ):
            for name, function in vars(
                importlib.import_module(module_info.name)
            ).items():
                if (
                    inspect.isfunction(function)
                    and function.__module__ == module_info.name
                    and _is_audit(function)
                ):
                    audits[name] = function
    return audits


def _is_audit(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required_params == ["spark", "source"]
        and signature.return_annotation is DataFrame
    )
