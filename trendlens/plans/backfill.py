"""Rebuild the trend store and the keyword history from the stored posts and a run schedule.

An interrupted backfill leaves the existing table intact. Rerunning it with the same name skips
the writes that already completed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.keyword_history import keyword_records
from trendlens.operators.schedule import last_detections, scheduled_keywords
from trendlens.operators.trend_store import new_trend_id, trend_records
from trendlens.settings import Settings
from trendlens.sources.store import Store
from trendlens.sources.written import Table


def backfill_trends(
    store: Store, schedule: DataFrame, settings: Settings, name: str = "backfill"
) -> DataFrame:
    """Overwrite the trend store with the result of replaying the scheduled runs from scratch.

    Returns the rebuilt records, each with the `run_id` that detected it.
    """
    detections = last_detections(store.posts.read(), schedule, settings.scoring)
    records = trend_records(detections, F.col("as_of")).withColumns(
        {"trend_id": new_trend_id(), "updated_at": F.col("detected_at")}
    )
    return _save_and_overwrite(
        store, store.trends, records.drop("as_of"), f"{name}-trends"
    )


def backfill_keywords(
    store: Store, schedule: DataFrame, settings: Settings, name: str = "backfill"
) -> DataFrame:
    """Overwrite the keyword history with the top keywords of every scheduled run.

    Returns the rebuilt records, each with its `run_id` and its `rank` in that run.
    """
    keywords = scheduled_keywords(
        store.posts.read(), schedule, settings.keywords_per_run, settings.keywords
    )
    run_name = F.concat_ws("-", F.lit(name), F.col("run_id"))
    records = keyword_records(keywords, F.col("as_of"), run_name)
    return _save_and_overwrite(
        store, store.keywords, records.drop("as_of"), f"{name}-keywords"
    )


def _save_and_overwrite(
    store: Store, target: Table, df: DataFrame, write_name: str
) -> DataFrame:
    """Save the rows with their run IDs to a backfill table, then overwrite `target` from it."""
    backfill_table = Table(
        store.spark, f"{store.path}/backfills/{write_name}", df.schema
    )
    backfill_table.replace(df, write_name)
    target.replace(backfill_table.read(), write_name)
    return backfill_table.read()
