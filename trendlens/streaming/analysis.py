"""Continuous detection: store each micro-batch of posts, then refresh trends and keywords."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trendlens.plans.detection import run_detection
from trendlens.settings import Settings
from trendlens.sources.store import Store
from trendlens.streaming.runner import start_foreach_batch_query, get_max_timestamp


def start_analysis(
    posts: DataFrame,
    store: Store,
    settings: Settings,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends each micro-batch of posts to the store and runs detection.

    Detection uses the latest `collected_at` in the store as `as_of` rather than wall-clock time, so
    a batch replayed after a restart gives the same result. The lookback window is read from the
    store, so it includes late-arriving posts.
    """
    as_of: datetime | None = None

    def store_and_detect(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal as_of
        name = f"stream-{batch_id}"
        store.posts.append(batch_df, name)
        if as_of is None:
            as_of = get_max_timestamp(store.posts.read(), "collected_at")
        else:
            as_of = max(
                as_of,
                get_max_timestamp(store.posts.written_as(name), "collected_at")
                or as_of,
            )
        if as_of is not None:
            run_detection(store, replace(settings, as_of=as_of), name)

    return start_foreach_batch_query(
        posts, store_and_detect, store.checkpoint_path("analysis"), trigger_interval
    )
