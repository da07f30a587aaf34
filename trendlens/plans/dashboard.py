"""Serving step: publish the six dashboard panels as JSON."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trendlens.functions.times import as_utc
from trendlens.plans.requests import REQUEST_TYPES, Request, write_responses
from trendlens.sources.store import Store
from trendlens.sources.write_log import WriteLog

DASHBOARD_TREND_LIMIT = 10
PANELS = {
    name: Request(name, DASHBOARD_TREND_LIMIT if name == "trending" else None)
    for name in REQUEST_TYPES
}


class Dashboard:
    """Dashboard snapshots in an output directory. Each snapshot has one subdirectory per panel.

    With a `glossary`, a snapshot also includes `trending-display`, the display table of its trends.
    """

    def __init__(
        self, spark: SparkSession, output: str, glossary: DataFrame | None = None
    ) -> None:
        self._log = WriteLog(spark, output)
        self._glossary = glossary

    def refresh(self, store: Store, as_of: datetime) -> str:
        """Publish a new snapshot and return its path.

        It atomically replaces the previous snapshot once all panels are written, so readers never
        see a mix of the two.
        """
        with self._log.begin(
            f"refresh-{as_utc(as_of):%Y%m%dT%H%M%S}", since=0
        ) as write:
            write_responses(
                store, PANELS, as_of, self._log.path_of(write), self._glossary
            )
        self._log.prune()
        return self._log.path_of(write)

    def current(self) -> str | None:
        """Return the path of the latest complete snapshot, or None if there is none."""
        snapshots = self._log.current()
        return self._log.path_of(snapshots[-1]) if snapshots else None
