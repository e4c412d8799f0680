"""Registry of built-in queries and streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from martflow.sources.tables import Sources
from martflow.sources.warehouse import Warehouse
from martflow.streaming.calls import CallHealth, OutageEpisodes, ReloadLedger
from martflow.streaming.feeds import FeedIngest
from martflow.streaming.job import StreamJob
from martflow.streaming.mart import MartRefresh
from martflow.streaming.payments import OrderPaymentMatch, PaymentTotals
from martflow.streaming.quality import QualityMonitor
from martflow.streaming.readiness import JobReadiness

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "ingest",
    "mart",
    "plans",
    "quality",
    "customers",
    "catalog",
    "calls",
    "runs",
    "models",
    "streaming",
)

# Job factories take a warehouse and the static source tables, which only some jobs use.
STREAM_JOBS: dict[str, Callable[[Warehouse, Sources], StreamJob]] = {
    MartRefresh.name: MartRefresh,
    QualityMonitor.name: QualityMonitor,
    FeedIngest.name: lambda warehouse, _: FeedIngest(warehouse),
    PaymentTotals.name: lambda warehouse, _: PaymentTotals(warehouse),
    OrderPaymentMatch.name: lambda warehouse, _: OrderPaymentMatch(warehouse),
    CallHealth.name: lambda warehouse, _: CallHealth(warehouse),
    OutageEpisodes.name: lambda warehouse, _: OutageEpisodes(warehouse),
    ReloadLedger.name: lambda warehouse, _: ReloadLedger(warehouse),
    JobReadiness.name: lambda warehouse, _: JobReadiness(warehouse),
}


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions of a package's ``queries`` module in definition order."""
    module = import_module(f"martflow.{package}.queries")
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def all_queries() -> dict[str, Query]:
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
