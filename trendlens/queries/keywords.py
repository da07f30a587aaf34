"""Keyword and phrase queries over post titles."""

from pyspark.sql import DataFrame, SparkSession

from trendlens.operators import keyword_history, keywords
from trendlens.plans.detection import run_name
from trendlens.queries.common import (
    AS_OF,
    IN_LOOKBACK,
    IS_KEYWORD,
    KEYWORD_METRICS,
    POST_KEYWORDS,
    SNAPSHOT_SETTINGS,
    read_lookback_posts,
)
from trendlens.settings import Settings
from trendlens.sources.tables import read_table


def title_tokens(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Tokenize each title and flag the tokens that are keywords."""
    return keywords.title_tokens(
        read_table(spark, data_dir, "posts"), settings.keywords
    )


TITLE_TOKENS_SQL = f"""
WITH pieces AS (
    SELECT *, unnest(words) AS word, generate_subscripts(words, 1)::INT AS position
    FROM (SELECT *, string_split(lower(title), ' ') AS words FROM posts))
SELECT post_id, position, word, {IS_KEYWORD} AS is_keyword, timestamp, engagement.score AS score
FROM pieces
"""


def keyword_tokens(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return one row per keyword occurrence in a title, with the post's timestamp and score."""
    tokens_df = keywords.keyword_tokens(
        read_table(spark, data_dir, "posts"), settings.keywords
    )
    return tokens_df.select("post_id", "word", "timestamp", "engagement.score")


KEYWORD_TOKENS_SQL = f"""
SELECT post_id, word, timestamp, engagement.score AS score FROM {POST_KEYWORDS}
"""


def keyword_counts(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Aggregate frequency and engagement per keyword across all posts."""
    return keywords.keyword_counts(
        read_table(spark, data_dir, "posts"), settings.keywords
    )


KEYWORD_COUNTS_SQL = (
    f"SELECT word, {KEYWORD_METRICS} FROM {POST_KEYWORDS} GROUP BY word"
)


def top_keywords(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the most frequent keywords in the lookback window."""
    counts_df = keywords.keyword_counts(
        read_lookback_posts(spark, data_dir, settings), settings.keywords
    )
    return keywords.top_keywords(counts_df, settings.keywords_per_run)


TOP_KEYWORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, word)::INT AS rank, word, {KEYWORD_METRICS}
FROM {POST_KEYWORDS} WHERE {IN_LOOKBACK} GROUP BY word QUALIFY rank <= 50
"""


def keyword_records(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Build the keyword history records for a detection run without writing them."""
    top_keywords_df = top_keywords(spark, data_dir, settings)
    records_df = keyword_history.keyword_records(
        top_keywords_df, settings.as_of, run_name(settings)
    )
    return records_df.drop("entry_id", "rank")


KEYWORD_RECORDS_SQL = f"""
SELECT word AS keyword, frequency, total_engagement, {AS_OF} AS timestamp FROM ({TOP_KEYWORDS_SQL})
"""


def subreddit_keywords(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the 20 most frequent keywords per subreddit."""
    posts_df = read_table(spark, data_dir, "posts")
    counts_df = keywords.keyword_counts(
        posts_df, settings.keywords, within=["subreddit"]
    )
    return keywords.top_keywords(counts_df, 20, within=["subreddit"])


SUBREDDIT_KEYWORDS_SQL = f"""
SELECT subreddit,
       row_number() OVER (PARTITION BY subreddit ORDER BY count(*) DESC, word)::INT AS rank,
       word, {KEYWORD_METRICS}
FROM {POST_KEYWORDS} GROUP BY subreddit, word QUALIFY rank <= 20
"""


def rising_keywords(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Compare each keyword's current rate with its baseline over the preceding 24 hours."""
    posts_df = read_table(spark, data_dir, "posts")
    return keywords.rising_keywords(
        posts_df, settings.as_of, settings.window_hours, rule=settings.keywords
    )


RISING_KEYWORDS_SQL = f"""
SELECT word, count(*) FILTER ({IN_LOOKBACK}) AS recent, count(*) - recent AS baseline,
       (recent / 3) / ((baseline + 1) / 24) AS growth
FROM {POST_KEYWORDS} WHERE timestamp >= {AS_OF} - INTERVAL 27 HOUR
GROUP BY word HAVING recent >= 5
"""


def trending_phrases(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the 50 most frequent keyword bigrams per day."""
    return keywords.daily_phrases(
        read_table(spark, data_dir, "posts"), rule=settings.keywords
    )


TRENDING_PHRASES_SQL = f"""
WITH keywords AS (SELECT * FROM ({TITLE_TOKENS_SQL}) WHERE is_keyword),
phrases AS (
    SELECT p.timestamp::DATE AS day, a.word || ' ' || b.word AS phrase, count(*) AS frequency,
           count(DISTINCT title) AS titles
    FROM keywords a
    JOIN keywords b ON b.post_id = a.post_id AND b.position = a.position + 1
    JOIN posts p ON p.post_id = a.post_id
    WHERE p.timestamp IS NOT NULL GROUP BY day, phrase)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY frequency DESC, phrase)::INT AS rank,
       phrase, frequency, titles
FROM phrases QUALIFY rank <= 50
"""


def distinctive_keywords(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the 20 keywords that best distinguish each category from the others."""
    posts_df = read_table(spark, data_dir, "posts")
    return keywords.distinctive_keywords(posts_df, rule=settings.keywords)


DISTINCTIVE_KEYWORDS_SQL = f"""
WITH counts AS (
    SELECT category, word, count(*) AS frequency,
           sum(count(*)) OVER (PARTITION BY word)::BIGINT AS overall
    FROM {POST_KEYWORDS} WHERE category IS NOT NULL GROUP BY category, word),
weights AS (SELECT *, frequency * frequency / overall AS weight FROM counts)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY weight DESC, word)::INT AS rank,
       word, frequency, overall, weight
FROM weights QUALIFY rank <= 20
"""


def keyword_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most-mentioned titles containing each stored keyword."""
    history_df = read_table(spark, data_dir, "keyword_history")
    return keywords.keyword_topics(history_df, read_table(spark, data_dir, "posts"))


KEYWORD_TOPICS_SQL = """
WITH titles AS (SELECT title, count(*) AS mentions FROM posts GROUP BY title),
carriers AS (SELECT DISTINCT *, unnest(string_split(lower(title), ' ')) AS keyword FROM titles)
SELECT keyword,
       row_number() OVER (PARTITION BY keyword ORDER BY mentions DESC, title)::INT AS rank,
       title, mentions, mentions / sum(mentions) OVER (PARTITION BY keyword) AS share
FROM carriers WHERE keyword IN (SELECT keyword FROM keyword_history) QUALIFY rank <= 5
"""


def keyword_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's rank change between consecutive stored runs."""
    return keyword_history.rank_changes(read_table(spark, data_dir, "keyword_history"))


_RUN_ENTRIES = """(
    SELECT timestamp AS run_at, keyword, max(h.frequency) AS frequency,
           dense_rank() OVER (ORDER BY timestamp) AS run,
           rank() OVER (PARTITION BY timestamp ORDER BY max(h.frequency) DESC)::INT AS rank
    FROM keyword_history h GROUP BY timestamp, keyword)"""

KEYWORD_RANK_CHANGES_SQL = f"""
WITH entries AS {_RUN_ENTRIES},
runs AS (SELECT DISTINCT run, run_at FROM entries),
previous AS (SELECT run + 1 AS run, keyword, rank AS previous_rank FROM entries)
SELECT runs.run_at, keyword, frequency, rank, previous_rank,
       CASE WHEN previous_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left'
            WHEN rank < previous_rank THEN 'up' WHEN rank > previous_rank THEN 'down'
            ELSE 'same' END AS movement
FROM entries FULL JOIN previous USING (run, keyword) JOIN runs USING (run)
"""


def keyword_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored keyword's latest and peak frequency and longest top-keyword streak."""
    return keyword_history.keyword_streak_stats(
        read_table(spark, data_dir, "keyword_history")
    )


KEYWORD_STREAKS_SQL = f"""
WITH stays AS (
    SELECT *, run - row_number() OVER (PARTITION BY keyword ORDER BY run) AS stay
    FROM {_RUN_ENTRIES})
SELECT keyword, count(*) AS runs, min(run_at) AS first_run, max(run_at) AS last_run,
       arg_max(frequency, run_at) AS latest_frequency, max(frequency) AS peak_frequency,
       max(length) AS longest_streak
FROM (SELECT *, count(*) OVER (PARTITION BY keyword, stay) AS length FROM stays)
GROUP BY keyword
"""
