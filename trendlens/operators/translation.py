"""Word-by-word headline translation using a glossary, and the reports built on it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.algorithms.ranking import top_k
from trendlens.algorithms.skew import fits_broadcast, salted_join
from trendlens.functions.display import (
    capitalize_first,
    compact_count,
    finite_or_zero,
    format_fixed_point,
    status_label,
)
from trendlens.functions.ids import hash_text
from trendlens.functions.words import (
    ascii_words,
    ascii_words_and_separators,
    is_ascii_word,
    split_words,
)

# A glossary up to this size is inlined in the query plan as a literal; a larger one is joined.
INLINE_GLOSSARY_BYTES = 512 * 2**10
_INLINE_BUCKETS = 1024


def translate(df: DataFrame, column: str, glossary: DataFrame) -> DataFrame:
    """Replace a text column with its translation.

    The text is lowercased, each ASCII word that is a glossary term is replaced once, and the
    first character is capitalized. With a small glossary this needs no shuffle.
    """
    glossary = glossary.select("term", "translation").filter(
        is_ascii_word(F.col("term"))
    )
    if fits_broadcast(glossary, INLINE_GLOSSARY_BYTES):
        translated = df.withColumn(column, _translate_inline(F.col(column), glossary))
    else:
        translated = _translate_by_join(df, column, glossary)
    return translated.withColumn(column, capitalize_first(F.col(column)))


def _translate_inline(text: Column, glossary: DataFrame) -> Column:
    """Translate using small hash-bucketed map literals, as Spark map lookups are linear scans."""

    def bucket_id(term: Column) -> Column:
        return F.pmod(F.hash(term), F.lit(_INLINE_BUCKETS))

    entries = F.to_json(
        F.map_from_entries(F.collect_list(F.struct("term", "translation")))
    )
    json_by_bucket = dict(
        glossary.groupBy(bucket_id(F.col("term"))).agg(entries).collect()
    )
    glossary_json = ",".join(
        json_by_bucket.get(bucket, "{}") for bucket in range(_INLINE_BUCKETS)
    )
    buckets = F.from_json(F.lit(f"[{glossary_json}]"), "array<map<string, string>>")

    def translate_word(word: Column) -> Column:
        return F.coalesce(F.get(buckets, bucket_id(word))[word], word)

    def translate_token(token: Column) -> Column:
        # Most tokens are a single plain word and can skip the expensive regex.
        rejoined = F.array_join(
            F.transform(ascii_words_and_separators(token), translate_word), ""
        )
        return F.when(token.rlike(r"\W"), rejoined).otherwise(translate_word(token))

    return F.array_join(F.transform(split_words(text), translate_token), " ")


def _translate_by_join(df: DataFrame, column: str, glossary: DataFrame) -> DataFrame:
    """Tokenize each distinct text, join the tokens to the glossary and reassemble them in order."""
    keyed = df.withColumn("_key", hash_text(column))
    tokens = (
        keyed.select("_key", column)
        .distinct()
        .select(
            "_key",
            F.posexplode(ascii_words_and_separators(column)).alias("offset", "term"),
        )
    )
    indexed_token = F.struct("offset", F.coalesce("translation", "term").alias("piece"))
    translations = (
        salted_join(tokens, glossary, ["term"], "left")
        .groupBy("_key")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(indexed_token))["piece"], ""
            ).alias("_translated")
        )
    )
    joined = salted_join(keyed, translations, ["_key"], "left")
    return joined.withColumn(column, F.coalesce("_translated", column)).select(
        df.columns
    )


def glossary_gaps(posts: DataFrame, glossary: DataFrame, k: int = 100) -> DataFrame:
    """Return the top `k` title words missing from the glossary, with their share of all words."""
    words = posts.select(F.explode(ascii_words("title")).alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("frequency"))
    total_words = counts.agg(F.sum("frequency")).scalar()
    # Avoid an anti join: Spark would push it below the aggregation, then recount for the total.
    joined = counts.join(glossary, F.col("word") == F.col("term"), "left")
    unmatched = joined.filter(F.col("term").isNull()).select(counts.columns)
    ranked = top_k(unmatched, k, F.desc("frequency"), "word")
    return ranked.withColumn("share", F.col("frequency") / total_words)


def trend_report(
    stored_trends: DataFrame, glossary: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Translate, label and format stored trends for display, with any `keep` columns first."""
    score = finite_or_zero(F.col("trend_score"))
    velocity = finite_or_zero(F.col("velocity"))
    velocity_text = F.concat(format_fixed_point(velocity, 1), F.lit("/h"))
    report = stored_trends.select(
        *keep,
        "trend_id",
        F.coalesce(F.nullif("title", F.lit("")), "topic").alias("headline"),
        status_label(F.col("status")).alias("status_label"),
        F.when(score == 0, "N/A")
        .otherwise(format_fixed_point(score, 2))
        .alias("score_text"),
        F.zeroifnull("mentions").alias("mentions"),
        compact_count(F.zeroifnull("total_score")).alias("interactions"),
        F.when(velocity != 0, velocity_text).alias("velocity_text"),
    )
    return translate(report, "headline", glossary)
