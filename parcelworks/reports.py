"""Registry of built-in reports, discovered from ``run_<name>(spark, data_dir)`` functions."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Report = Callable[[SparkSession, str], DataFrame]

MODULES = (
    "changes.reconciliation",
    "changes.register",
    "fx.exchange_rates",
    "market.holdings",
    "market.places",
    "market.returns",
    "market.screening",
    "models.price_indices",
    "models.rent_models",
    "models.valuation",
    "moderation.classifier",
    "moderation.scores",
    "moderation.takedown",
    "plans.dashboard",
    "plans.jobs",
    "plans.maintenance",
    "plans.refresh",
    "rentals.cleaning",
    "rentals.maps",
    "rentals.rents",
    "rentals.supply",
    "sales.cleaning",
    "sales.prices",
    "sales.quality",
    "sales.trends",
    "sources.archive",
    "sources.extra_fields",
    "sources.inference",
    "sources.rent_index",
    "steps.queries",
    "streaming.feeds",
    "streaming.reviews",
    "streaming.sales",
)


def discover_reports() -> dict[str, Report]:
    """Map report names to the ``run_*`` functions that take only ``spark`` and ``data_dir``."""
    reports = {}
    for module_name in MODULES:
        module = importlib.import_module(f"parcelworks.{module_name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(function).parameters)
            if name.startswith("run_") and parameters == ["spark", "data_dir"]:
                reports[name.removeprefix("run_")] = function
    return reports
