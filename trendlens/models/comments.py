"""Predict a post's comment count from its other fields."""

from datetime import datetime

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.times import as_utc
from trendlens.models.features import (
    is_missing,
    log1p_positive_part,
    log1p_negative_part,
)
from trendlens.operators.posts import flatten_engagement
from trendlens.sources.scratch import ScratchSpace

# Sources and categories are hashed into this many features, so the model size is fixed.
NUM_HASHED_FEATURES = 256
# Cap log-scale predictions so the comment count fits in a 64-bit integer.
MAX_LOG_COMMENTS = 43.0

_INPUT_COLUMNS = ("source", "category", "score", "upvote_ratio")


def predict_comments(posts: DataFrame, train_before: datetime) -> DataFrame:
    """Train on posts before `train_before` with a valid comment count and predict all others.

    The model is a ridge regression on ln(1 + comments), which is solved in one pass.
    """
    is_training = (F.col("comments") >= 0) & (F.col("timestamp") < as_utc(train_before))
    posts = flatten_engagement(posts)
    train_df = posts.filter(is_training)
    inference_df = posts.filter(~is_training.eqNullSafe(True))
    if train_df.isEmpty():
        return inference_df.select("post_id", "comments", F.lit(0.0).alias("predicted"))

    # Aggregate posts with identical inputs into one weighted example to shrink the training set.
    train_df = train_df.groupBy(*_INPUT_COLUMNS).agg(
        F.avg(F.log1p("comments")).alias("label"), F.count("*").alias("weight")
    )
    regression = LinearRegression(solver="normal", regParam=1e-3, weightCol="weight")
    model = regression.fit(
        _with_features(ScratchSpace(posts.sparkSession, "comments").save(train_df))
    )
    clamped_prediction = F.least(
        F.greatest("prediction", F.lit(0.0)), F.lit(MAX_LOG_COMMENTS)
    )
    predictions = model.transform(_with_features(inference_df))
    return predictions.select(
        "post_id", "comments", F.expm1(clamped_prediction).alias("predicted")
    )


def _with_features(posts: DataFrame) -> DataFrame:
    score = F.col("score")
    ratio = F.col("upvote_ratio")
    ratio = F.when(ratio.between(0, 1), ratio)
    numeric_features = {
        "upvotes": log1p_positive_part(score),
        "upvotes_squared": log1p_positive_part(score) ** 2,
        "downvotes": log1p_negative_part(score),
        "no_score": is_missing(score),
        "ratio": F.zeroifnull(ratio),
        "no_ratio": is_missing(ratio),
    }
    hasher = FeatureHasher(
        inputCols=["source", "category"],
        outputCol="labels",
        numFeatures=NUM_HASHED_FEATURES,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "labels"], outputCol="features"
    )
    return assembler.transform(hasher.transform(posts.withColumns(numeric_features)))
