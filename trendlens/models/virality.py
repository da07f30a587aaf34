"""Predict whether a topic will go viral from its first minutes of activity."""

import logging
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.algorithms.skew import salted_join
from trendlens.functions.aggregates import exact_sum
from trendlens.functions.scoring import DEFAULT_SCORING, ScoringConfig
from trendlens.functions.times import HOUR, as_utc, to_microseconds
from trendlens.models.features import is_missing, log1p_positive_part
from trendlens.operators.posts import filter_not_null
from trendlens.operators.trends import engagement_totals, with_score
from trendlens.settings import MIN_MENTIONS, WINDOW_HOURS
from trendlens.sources.scratch import ScratchSpace

logger = logging.getLogger(__name__)

EARLY_WINDOW = timedelta(minutes=30)
# Training converges when the loss changes by less than this tolerance. Spark also requires an
# iteration limit, which is set far higher than needed; reaching it logs a warning.
FIT_TOLERANCE = 1e-6
MAX_FIT_ITERATIONS = 10_000


def predict_virality(
    posts: DataFrame,
    train_before: datetime,
    hours: int = WINDOW_HOURS,
    min_mentions: int = MIN_MENTIONS,
    scoring: ScoringConfig = DEFAULT_SCORING,
) -> DataFrame:
    """Predict the probability that a title is viral `hours` after it is first seen.

    A logistic regression is trained on titles first seen before `train_before` and applied to the
    rest. Features use only the posts in a title's `EARLY_WINDOW`; `went_viral` is the true label.
    """
    titles = ScratchSpace(posts.sparkSession, "virality").save(
        _build_labeled_examples(posts, hours, min_mentions, scoring)
    )
    titles = titles.withColumns(
        {
            "features": array_to_vector("features"),
            "label": F.col("went_viral").cast("double"),
        }
    )
    is_training = F.col("first_seen") < as_utc(train_before)
    train_df = titles.filter(is_training)
    inference_df = titles.filter(~is_training)

    positive_rate = train_df.agg(F.avg("label")).first()[0] or 0.0
    if 0 < positive_rate < 1:
        inference_df = _fit(train_df).transform(inference_df)
        probability = vector_to_array("probability")[1]
    else:
        probability = F.lit(positive_rate)
    return inference_df.select(
        "title", "first_seen", "went_viral", probability.alias("probability")
    )


def _fit(train_df: DataFrame) -> LogisticRegressionModel:
    regression = LogisticRegression(
        regParam=1e-4, tol=FIT_TOLERANCE, maxIter=MAX_FIT_ITERATIONS
    )
    model = regression.fit(train_df)
    if model.summary.totalIterations >= MAX_FIT_ITERATIONS:
        logger.warning(
            "the virality model did not converge in %d steps", MAX_FIT_ITERATIONS
        )
    return model


def _build_labeled_examples(
    posts: DataFrame, hours: int, min_mentions: int, scoring: ScoringConfig
) -> DataFrame:
    posts = filter_not_null(posts, "title", "timestamp")
    first_seen = posts.groupBy("title").agg(F.min("timestamp").alias("first_seen"))
    age_micros = F.unix_micros("timestamp") - F.unix_micros("first_seen")
    titles = (
        salted_join(
            posts.select("post_id", "title", "timestamp", "engagement"),
            first_seen,
            ["title"],
        )
        .filter(age_micros < to_microseconds(hours * HOUR))
        .groupBy("title", "first_seen")
        .agg(
            *engagement_totals(),
            _early_window_features(age_micros, scoring).alias("features"),
        )
    )
    went_viral = (F.col("mentions") >= min_mentions) & (F.col("status") == "viral")
    return with_score(titles, scoring).select(
        "title", "first_seen", went_viral.alias("went_viral"), "features"
    )


def _early_window_features(age_micros: Column, scoring: ScoringConfig) -> Column:
    """Aggregate a title's posts within `EARLY_WINDOW` into a feature array."""

    def when_early(value: Column) -> Column:
        return F.when(age_micros < to_microseconds(EARLY_WINDOW), value)

    mentions = F.count(when_early(age_micros))
    score = exact_sum(when_early(F.col("engagement.score")))
    comments = exact_sum(when_early(F.col("engagement.num_comments")))
    trend_score = scoring.score(score, mentions, comments)
    return F.array(
        F.log(mentions),
        (mentions == 1).cast("double"),
        F.max(when_early(age_micros)) / to_microseconds(EARLY_WINDOW),
        F.avg(when_early(log1p_positive_part(F.col("engagement.score")))),
        log1p_positive_part(comments / mentions),
        log1p_positive_part(trend_score),
        is_missing(trend_score),
    )
