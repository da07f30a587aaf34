"""Look up and run the built-in queries by name."""

import inspect
from collections.abc import Callable
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from trendlens.queries import (
    dashboard,
    detection,
    estimates,
    history,
    keywords,
    learning,
    networks,
    operations,
    posts,
    spread,
    streams,
    trends,
    volume,
)
from trendlens.settings import Settings

_MODULES = (
    posts,
    trends,
    keywords,
    volume,
    detection,
    dashboard,
    history,
    spread,
    networks,
    estimates,
    learning,
    streams,
    operations,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


class UnusedOption(ValueError):
    """Raised when an option has no effect on a query. The message is the option name."""


def run_query(
    name: str, spark: SparkSession, data_dir: str, settings: Settings, **options: object
) -> DataFrame:
    """Run a query. Each option must be a query parameter or override a setting the query reads."""
    query, accessed_attrs = all_queries()[name], set()
    parameters = inspect.signature(query).parameters
    base_settings = {
        field.name: getattr(settings, field.name)
        for field in fields(settings)
        if field.init
    }
    query_kwargs = {
        option: options.pop(option) for option in list(options) if option in parameters
    }

    class WatchedSettings(Settings):
        def __getattribute__(self, attribute: str) -> object:
            accessed_attrs.add(attribute)
            return super().__getattribute__(attribute)

    def reject_unused_options(used_options: set[str]) -> None:
        if unused_options := options.keys() - used_options:
            raise UnusedOption(min(unused_options))

    reject_unused_options(set(base_settings) if "settings" in parameters else set())
    if "settings" in parameters:
        query_kwargs["settings"] = WatchedSettings(**base_settings | options)
    accessed_attrs.clear()
    result = query(spark, data_dir, **query_kwargs)
    reject_unused_options(accessed_attrs)
    return result


def get_reference_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the query's reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
