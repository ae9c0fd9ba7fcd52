"""Registry of predefined queries, and temporary views for ad hoc SQL."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from venuelens.plans.dashboard.cleaning import clean_listings
from venuelens.plans.exploration.cleaning import (
    categorised,
    distinct_listings,
    impute_listings,
)
from venuelens.plans.quality.strict import clean_listings_strict

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans.ingestion",
    "plans.quality",
    "plans.business",
    "plans.exploration",
    "plans.market",
    "plans.dashboard",
    "plans.modelling",
    "plans.labs",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    """Return all public `queries` functions by name; each takes a session and a data directory."""
    modules = (
        import_module(f"venuelens.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def register_views(listings: DataFrame) -> None:
    """Register the raw listings and each cleaned variant as temporary views for `spark.sql`."""
    views = {
        "listings": listings,
        "clean_listings": clean_listings(listings),
        "analysis_listings": categorised(impute_listings(distinct_listings(listings))),
        "strict_listings": clean_listings_strict(listings),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
