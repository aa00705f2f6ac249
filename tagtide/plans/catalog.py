"""Registry of all plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagtide.plans import (
    anomalies,
    diffusion,
    events,
    feed_health,
    files,
    geography,
    hashtags,
    ingest,
    keywords,
    models,
    networks,
    posts,
    reports,
    sketches,
    streams,
    tokens,
    words,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    reports,
    ingest,
    feed_health,
    files,
    posts,
    tokens,
    words,
    keywords,
    hashtags,
    events,
    anomalies,
    geography,
    networks,
    diffusion,
    sketches,
    models,
    streams,
)

PLANS: dict[str, Plan] = {
    name: plan
    for module in _MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}


def sql_of(name: str) -> str | None:
    """Return a plan's DuckDB reference query, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(PLANS[name]), f"{name.upper()}_SQL", None)
