"""Ingestion step: load feed lines into the post store and quarantine malformed lines."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlens.functions.aggregates import sum_or_zero
from trendlens.functions.ids import stable_id
from trendlens.operators.feed import batch_receipts, parse_posts, malformed_lines
from trendlens.session import run_concurrently
from trendlens.sources.inbox import stream_inbox
from trendlens.sources.store import Store
from trendlens.streaming.runner import start_foreach_batch_query

logger = logging.getLogger(__name__)


class IngestReport(NamedTuple):
    """Counts of posts inserted and lines quarantined by an ingestion run."""

    inserted: int
    quarantined: int

    def __str__(self) -> str:
        return f"{self.inserted} posts inserted, {self.quarantined} lines quarantined"


def store_lines(lines: DataFrame, store: Store, write_name: str) -> None:
    """Append valid lines as posts, quarantine malformed lines, and write a receipt per batch.

    Rows are not deduplicated. Each of the three writes is idempotent per `write_name`. A collector
    batch that arrives in several parts gets one receipt per part.
    """
    post_id = stable_id(
        F.lit(write_name), F.col("batch_id"), F.monotonically_increasing_id()
    )
    run_concurrently(
        store.spark,
        lambda: store.posts.append(
            parse_posts(lines).withColumn("post_id", post_id), write_name
        ),
        lambda: store.quarantine.append(malformed_lines(lines), write_name),
    )
    receipts = batch_receipts(
        store.posts.written_as(write_name), store.quarantine.written_as(write_name)
    )
    store.receipts.append(receipts, write_name)


def start_ingest(
    lines: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
    then: Callable[[DataFrame, str], None] | None = None,
) -> StreamingQuery:
    """Start a streaming query that ingests feed lines.

    The optional `then` callback receives each micro-batch and its write name after it is stored.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        write_name = f"ingest-{batch_id}"
        store_lines(batch, store, write_name)
        if then:
            then(batch, write_name)

    return start_foreach_batch_query(
        lines, process_batch, store.checkpoint_path("ingest"), trigger_interval
    )


def ingest(inbox: str, store: Store, layout: str = "posts") -> IngestReport:
    """Ingest all unprocessed files in the inbox.

    The store's checkpoint tracks processed files, so the inbox does not need to be emptied and
    restarting after an interruption does not append anything twice.
    """
    before = _receipt_totals(store)
    start_ingest(stream_inbox(store.spark, inbox, layout), store).awaitTermination()
    after = _receipt_totals(store)
    report = IngestReport(
        after.inserted - before.inserted, after.quarantined - before.quarantined
    )
    logger.info("ingested %s: %s", inbox, report)
    return report


def _receipt_totals(store: Store) -> IngestReport:
    return IngestReport(
        *store.receipts.read().agg(*map(sum_or_zero, IngestReport._fields)).first()
    )
