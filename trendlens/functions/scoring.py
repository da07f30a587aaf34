"""Compute a topic's trend score, status and velocity from its engagement."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendlens.functions.times import whole_seconds_between

STATUSES = ("viral", "rising", "emerging", "normal")
ACTIVE_STATUSES = ("viral", "rising")


@dataclass(frozen=True)
class ScoringConfig:
    """Trend score weights and the minimum score for each status.

    Weights are in thousandths of a point. Using integer weights and dividing once at the end
    prevents floating-point error from pushing a score that is exactly on a threshold below it.
    """

    per_upvote: float = 4
    per_mention: float = 150
    per_comment: float = 15
    viral_from: float = 10
    rising_from: float = 5
    emerging_from: float = 2

    def score(
        self, total_score: Column, mentions: Column, total_comments: Column
    ) -> Column:
        """Return the trend score, or null if either total is null."""
        return (
            total_score * float(self.per_upvote)
            + mentions * float(self.per_mention)
            + total_comments * float(self.per_comment)
        ) / 1000

    def status(self, score: Column) -> Column:
        """Map a score to its status; a null score maps to `normal`."""
        return (
            F.when(score >= self.viral_from, "viral")
            .when(score >= self.rising_from, "rising")
            .when(score >= self.emerging_from, "emerging")
            .otherwise("normal")
        )


DEFAULT_SCORING = ScoringConfig()


def span_hours(first_seen: Column | str, last_seen: Column | str) -> Column:
    """Return the hours between two timestamps, each truncated to whole seconds."""
    return whole_seconds_between(first_seen, last_seen) / 3600


def velocity(mentions: Column, hours: Column) -> Column:
    """Return mentions per hour, or the mention count if they all fall in the same second."""
    return F.coalesce(F.try_divide(mentions, hours), mentions.cast("double"))
