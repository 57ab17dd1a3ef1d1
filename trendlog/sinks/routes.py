"""Fan-out of log events to several sinks, each with its own minimum level.

A route is a name, a minimum level, an optional transformation and a sink
callable ``sink(df, route_name)``. The input is cached once and read by every
route, so a micro-batch is computed once however many routes it feeds. Every
route is tried; failures are collected and raised together afterwards, so
one failing sink never keeps the others from receiving their events.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from trendlog.functions.levels import at_least, check_level


@dataclass(frozen=True)
class Route:
    name: str
    min_level: str
    sink: Callable[[DataFrame, str], None]
    transform: Callable[[DataFrame], DataFrame] | None = None

    def __post_init__(self):
        check_level(self.min_level)


class RouteErrors(RuntimeError):
    """One or more routes failed; ``errors`` maps route names to exceptions."""

    def __init__(self, errors: dict):
        self.errors = errors
        super().__init__("; ".join(f"{k}: {v}" for k, v in errors.items()))


def route_rows(events: DataFrame, route: Route) -> DataFrame:
    """The events one route receives, after its own transformation."""
    selected = events.where(at_least("level", route.min_level))
    return route.transform(selected) if route.transform else selected


def route_events(events: DataFrame, routes: list[Route]) -> None:
    """Send ``events`` to every route whose minimum level they meet."""
    cached = events.persist(StorageLevel.MEMORY_AND_DISK)
    errors = {}
    try:
        for route in routes:
            try:
                route.sink(route_rows(cached, route), route.name)
            except Exception as err:  # every route is tried before raising
                errors[route.name] = err
    finally:
        cached.unpersist()
    if errors:
        raise RouteErrors(errors)


def parquet_sink(root: str, mode: str = "append"):
    """A sink that writes each route's rows under ``root/route=<name>``."""

    def write(df: DataFrame, name: str) -> None:
        df.write.mode(mode).parquet(f"{root}/route={name}")

    return write
