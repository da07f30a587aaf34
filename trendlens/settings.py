"""Run settings and TOML config loading."""

import tomllib
from dataclasses import dataclass, field
from datetime import UTC, datetime
from pathlib import Path

from trendlens.functions.scoring import DEFAULT_SCORING, ScoringConfig
from trendlens.functions.times import as_utc
from trendlens.functions.words import DEFAULT_RULE, KeywordRule

WINDOW_HOURS = 3
MIN_MENTIONS = 5
KEYWORDS_PER_RUN = 50


@dataclass(frozen=True)
class Settings:
    """Time window, threshold and scoring configuration for a detection run.

    Attributes:
        as_of: Reference time of the run. Defaults to now; a naive datetime is treated as UTC.
        window_hours: Length of the lookback window, in hours before `as_of`.
        min_mentions: Minimum number of posts for a title to count as a trend.
        keywords_per_run: Number of keywords the run appends to the keyword history.
        scoring: Trend score weights and status thresholds.
        keywords: Rule for extracting keywords from titles.
    """

    as_of: datetime | None = None
    window_hours: int = WINDOW_HOURS
    min_mentions: int = MIN_MENTIONS
    keywords_per_run: int = KEYWORDS_PER_RUN
    scoring: ScoringConfig = DEFAULT_SCORING
    keywords: KeywordRule = DEFAULT_RULE
    _follows_clock: bool = field(default=False, init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        if self.as_of is None:
            object.__setattr__(self, "_follows_clock", True)
            object.__setattr__(self, "as_of", clock())
        if not isinstance(self.as_of, datetime):
            raise ValueError(f"as_of must be a date and time, not {self.as_of!r}")
        object.__setattr__(self, "as_of", as_utc(self.as_of))
        for name in ("window_hours", "min_mentions", "keywords_per_run"):
            if getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must be at least 1, not {getattr(self, name)}"
                )

    def now(self) -> datetime:
        """Return `as_of` if set explicitly, otherwise the current time, for long-running jobs."""
        return clock() if self._follows_clock else self.as_of


def clock() -> datetime:
    """Return the current UTC time."""
    return datetime.now(UTC)


def load_settings(path: str | None = None, **overrides: object) -> Settings:
    """Load settings from an optional TOML file. Overrides that are not None take precedence."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8")) if path else {}
    config["scoring"] = ScoringConfig(**config.get("scoring", {}))
    config["keywords"] = KeywordRule(**config.get("keywords", {}))
    config.update(
        {name: value for name, value in overrides.items() if value is not None}
    )
    return Settings(**config)
