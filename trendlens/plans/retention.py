"""Data retention: archive old posts to limit the size of the live post store."""

from datetime import datetime

from pyspark.sql import functions as F

from trendlens.functions.times import hours_before
from trendlens.operators.summaries import TIMELINE_HOURS
from trendlens.sources.post_table import PostTable
from trendlens.sources.store import Store
from trendlens.sources.written import unique_write_name


def archive_old_posts(
    store: Store, archive: PostTable, as_of: datetime, hours: int = TIMELINE_HOURS
) -> int:
    """Move posts more than `hours` hours older than `as_of` to the archive and return their count.

    Undated posts are retained. Only date partitions with expired posts are rewritten. The store's
    running totals still include archived posts, so the dashboard's all-time metrics do not change.

    Posts are appended to the archive before being removed from the store. If the job is interrupted
    in between, the next run matches on `post_id` to avoid archiving them twice.
    """
    is_expired = F.col("timestamp") < hours_before(as_of, hours)
    expired_by_date = (
        store.posts.read().filter(is_expired).groupBy(F.col("post_date").cast("string"))
    )
    expired_counts = dict(expired_by_date.count().collect())
    if expired_counts:
        dates = list(expired_counts)
        write_name = unique_write_name("retention")
        store.posts.adopt_initial()
        posts = store.posts.read(dates)
        archived_ids = archive.read(dates).select("post_id")
        archive.append(
            posts.filter(is_expired).join(archived_ids, "post_id", "left_anti"),
            write_name,
        )
        store.posts.replace(posts.filter(~is_expired), write_name, dates)
        store.posts.remove_replaced(dates)
    return sum(expired_counts.values())
