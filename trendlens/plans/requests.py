"""Serve read-only requests from a store."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from trendlens.functions.times import hours_before
from trendlens.operators import serving, summaries
from trendlens.operators.translation import trend_report
from trendlens.sources.json_files import write_json_tables
from trendlens.sources.store import Store

# Maps each supported request type to the argument it accepts, if any.
REQUEST_TYPES = {
    "stats": None,
    "trending": "limit",
    "keywords": "limit",
    "timeline": "hours",
    "sources": None,
    "categories": None,
}


@dataclass(frozen=True)
class Request:
    """A request type and its argument (None for the default). A `limit` of 0 means no limit."""

    question: str
    limit: int | None = None
    hours: int | None = None

    def __post_init__(self) -> None:
        if self.question not in REQUEST_TYPES:
            raise ValueError(
                f"a question is one of {list(REQUEST_TYPES)}, not {self.question!r}"
            )
        for name, value in self.arguments.items():
            if name != REQUEST_TYPES[self.question]:
                raise ValueError(f"{self.question} takes no {name}")
            if value < 0:
                raise ValueError(f"{name} cannot be negative")

    def __str__(self) -> str:
        return self.question + "".join(
            f"?{name}={value}" for name, value in self.arguments.items()
        )

    @property
    def arguments(self) -> dict[str, int]:
        """The arguments that are not None, keyed by name."""
        candidates = {"limit": self.limit, "hours": self.hours}
        return {name: value for name, value in candidates.items() if value is not None}


def build_responses(
    store: Store,
    requests: Mapping[str, Request],
    as_of: datetime,
    glossary: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build a response for each named request from a single snapshot of the store.

    All-time metrics come from the running totals, so only posts in the lookback window are read.
    With a glossary, each trending response also gets a display table named `<name>-display`.
    """
    max_hours = max(
        summaries.TIMELINE_HOURS, *(req.hours or 0 for req in requests.values())
    )
    recent_posts = store.posts.since(hours_before(as_of, max_hours))
    totals = store.posts.totals()
    trends = store.trends.read()
    keywords = store.keywords.read()
    handlers = {
        "stats": lambda: serving.dashboard_stats(
            recent_posts, trends, keywords, as_of, totals
        ),
        "trending": lambda **kwargs: serving.top_stored_trends(trends, **kwargs),
        "keywords": lambda **kwargs: serving.top_stored_keywords(keywords, **kwargs),
        "timeline": lambda **kwargs: summaries.hourly_timeline(
            recent_posts, as_of, **kwargs
        ),
        "sources": lambda: summaries.sources_from_totals(totals),
        "categories": lambda: summaries.categories_from_totals(totals),
    }
    responses = {}
    for name, request in requests.items():
        responses[name] = handlers[request.question](**request.arguments)
        if request.question == "trending" and glossary is not None:
            display_table = trend_report(responses[name], glossary, keep=["rank"])
            responses[f"{name}-display"] = display_table.orderBy("rank")
    return responses


def write_responses(
    store: Store,
    requests: Mapping[str, Request],
    as_of: datetime,
    output: str,
    glossary: DataFrame | None = None,
) -> None:
    """Write each response from `build_responses` as JSON to a new subdirectory named after it."""
    write_json_tables(
        store.spark, build_responses(store, requests, as_of, glossary), output
    )
