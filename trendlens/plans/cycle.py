"""End-to-end pipeline: ingest posts, detect trends and refresh the dashboard."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trendlens.plans.dashboard import Dashboard
from trendlens.plans.detection import DetectionReport, run_detection
from trendlens.plans.ingest import IngestReport, ingest, start_ingest
from trendlens.schemas import POST_FEED_SCHEMA
from trendlens.settings import Settings
from trendlens.sources.store import Store
from trendlens.sources.written import Table
from trendlens.streaming.runner import get_max_timestamp


class CycleReport(NamedTuple):
    """Results of each step of a cycle; `refresh` is the path of the published dashboard snapshot."""

    ingested: IngestReport
    detected: DetectionReport
    refresh: str


def run_cycle(
    inbox: str,
    store: Store,
    output: str,
    settings: Settings,
    layout: str = "posts",
    glossary: DataFrame | None = None,
) -> CycleReport:
    """Ingest pending batches, detect trends over existing and new posts, and refresh the dashboard.

    Rerunning with the same settings after an interruption skips completed writes to the store.
    """
    ingest_report = ingest(inbox, store, layout)
    detection_report = run_detection(store, settings)
    snapshot_path = Dashboard(store.spark, output, glossary).refresh(
        store, settings.as_of
    )
    return CycleReport(ingest_report, detection_report, snapshot_path)


def start_cycle(
    lines: DataFrame,
    store: Store,
    output: str,
    settings: Settings,
    trigger_interval: str | None = None,
    glossary: DataFrame | None = None,
) -> StreamingQuery:
    """Run the cycle on each micro-batch of streamed feed lines to keep the dashboard up to date.

    `as_of` is the high-water mark of `received_at`. It is persisted in the store, so late files and
    restarts never move it backwards, and replaying a batch gives the same result.
    """
    dashboard = Dashboard(store.spark, output, glossary)
    high_water_mark = Table(
        store.spark,
        f"{store.path}/clock",
        StructType([POST_FEED_SCHEMA["received_at"]]),
    )
    store.posts.count_initial()

    def detect_and_refresh(batch: DataFrame, write_name: str) -> None:
        received_times = batch.select("received_at").union(high_water_mark.read())
        high_water_mark.replace(
            received_times.agg(F.max("received_at").alias("received_at")), write_name
        )
        if as_of := get_max_timestamp(high_water_mark.read(), "received_at"):
            run_detection(store, replace(settings, as_of=as_of), write_name)
            dashboard.refresh(store, as_of)

    return start_ingest(lines, store, trigger_interval, then=detect_and_refresh)
