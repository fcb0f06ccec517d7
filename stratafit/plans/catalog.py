"""Discover and run plans by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stratafit import plans

Plan = Callable[..., DataFrame]


def available_plans() -> dict[str, Plan]:
    """Return this package's public functions that take ``(spark, data_dir)`` first, by name."""
    plans_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            leading_params = list(inspect.signature(function).parameters)[:2]
            if leading_params == ["spark", "data_dir"] and not name.startswith("_"):
                plans_by_name[name] = function
    return dict(sorted(plans_by_name.items()))


def run_plan(
    plan: Plan, spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Run a plan, passing ``output_dir`` if the plan accepts it."""
    if "output_dir" in inspect.signature(plan).parameters:
        return plan(spark, data_dir, output_dir=output_dir)
    return plan(spark, data_dir)
