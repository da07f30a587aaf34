"""License notice detection with an exact set-similarity join, using only built-in Spark functions.

Texts are split into overlapping blocks of words. A block matches a template if it contains enough
of the template's distinct words, in any order. Words are sorted by ascending corpus frequency, and
the length, prefix and positional filters of PPJoin (Xiao et al., 2008) prune most candidate pairs
before their overlap is computed. The filters produce no false negatives.
"""

import math
import string
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SEPARATORS = "".join(chr(code) for code in range(0x80) if not chr(code).isalnum())
# A single translate call lowercases A-Z and maps separators to spaces, much faster than a regex.
_NORMALIZATION_MAP = (
    string.ascii_uppercase + _SEPARATORS,
    string.ascii_lowercase + " " * len(_SEPARATORS),
)
_POSTING_COLUMNS = (
    "token",
    "template_place",
    "label",
    "notice",
    "phrase",
    "template_tokens",
    "needed",
)


class LicenseTemplate(NamedTuple):
    """The text of a license notice and the label assigned to matching documents."""

    label: str
    notice: str


# Short statements that name a license.
STATEMENTS = (
    LicenseTemplate("mit", "under the mit license"),
    LicenseTemplate("apache-2", "apache license version 2"),
    LicenseTemplate("cc-by-nc", "cc by nc"),
)
# Names and characteristic sentences of common licenses.
NOTICES = (
    LicenseTemplate("agpl", "gnu affero general public"),
    LicenseTemplate("all-rights-reserved", "all rights reserved"),
    LicenseTemplate(
        "apache-2", "you may not use this file except in compliance with the license"
    ),
    LicenseTemplate(
        "bsd",
        "redistribution and use in source and binary forms with or without modification",
    ),
    LicenseTemplate("cc-by-nc", "creative commons attribution noncommercial"),
    LicenseTemplate("cc-by-sa", "cc by sa"),
    LicenseTemplate("cc-by-sa", "creative commons attribution sharealike"),
    LicenseTemplate("cc0", "cc0 public domain dedication"),
    LicenseTemplate("gpl", "gnu general public license"),
    LicenseTemplate("lgpl", "gnu lesser general public"),
    LicenseTemplate(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    LicenseTemplate("mpl", "mozilla public license"),
    LicenseTemplate(
        "unlicense", "free and unencumbered software released into the public domain"
    ),
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = STATEMENTS + NOTICES,
    min_containment: float = 0.8,
    stride: int = 32,
) -> DataFrame:
    """Return `doc_id`, `n_words` and `matches` (in text order) for each (doc_id, text) row.

    A block starts every `stride` words and is long enough to hold any template that starts in its
    stride. Each match contains `block_start` (a word offset), the template's `label` and `notice`,
    `containment` (the fraction of its distinct words in the block), and `places` (the word offsets
    of exact phrase matches starting within the stride). Each exact match is thus reported once.

    A-Z are lowercased, and words are runs of a-z, digits and non-ASCII characters. A null or empty
    text has no words or matches. Duplicate rows and rows with null ids are preserved.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    normalized = {
        template: template.notice.translate(str.maketrans(*_NORMALIZATION_MAP))
        for template in templates
    }
    phrases = {
        template: list(filter(None, text.split(" ")))
        for template, text in normalized.items()
    }
    if not phrases or not all(phrases.values()):
        raise ValueError("there must be templates, and each must have a word")

    text = F.coalesce("text", F.lit(""))
    texts = documents.select(
        "doc_id",
        F.xxhash64(text).alias("text_hash"),
        F.array_remove(F.split(F.translate(text, *_NORMALIZATION_MAP), " "), "").alias(
            "words"
        ),
    )
    vocabulary = _sort_vocabulary_by_frequency(
        texts, {word for phrase in phrases.values() for word in phrase}
    )
    postings = _build_prefix_postings(
        phrases, vocabulary, Fraction(str(min_containment))
    )
    block_size = stride + max(map(len, phrases.values())) - 1
    probes = _explode_block_prefixes(
        texts, vocabulary, stride, block_size, min(row[-1] for row in postings)
    )
    # Safe to broadcast: the index has at most one row per template word, regardless of corpus size.
    rows = F.inline(F.array([F.struct(*map(F.lit, row)) for row in postings]))
    index = (
        documents.sparkSession.range(1, numPartitions=1)
        .select(rows)
        .toDF(*_POSTING_COLUMNS)
    )
    return _group_matches_by_document(
        _match_templates(probes, F.broadcast(index), stride)
    )


def _sort_vocabulary_by_frequency(texts: DataFrame, vocabulary: set[str]) -> list[str]:
    """Sort template words by ascending corpus frequency. Other words cannot affect the overlap."""
    words = texts.select(F.explode_outer("words").alias("word"))
    counts = dict(
        words.filter(F.col("word").isin(vocabulary)).groupBy("word").count().collect()
    )
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _build_prefix_postings(
    phrases: dict[LicenseTemplate, list[str]],
    vocabulary: list[str],
    min_containment: Fraction,
) -> list[tuple]:
    """Index each template by its k + 1 rarest words, where a match may be missing up to k words."""
    postings = []
    for template, phrase in phrases.items():
        tokens = [word for word in vocabulary if word in phrase]
        required_overlap = math.ceil(min_containment * len(tokens))
        for position, token in enumerate(tokens[: len(tokens) - required_overlap + 1]):
            postings.append(
                (token, position, *template, phrase, tokens, required_overlap)
            )
    return postings


def _explode_block_prefixes(
    texts: DataFrame,
    vocabulary: list[str],
    stride: int,
    block_size: int,
    min_overlap: int,
) -> DataFrame:
    """Return one row per (block, prefix token), plus a null-block sentinel row per document."""
    starts = F.sequence(
        F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(stride)
    )
    blocks = F.transform(starts, lambda start: F.slice("words", start + 1, block_size))
    prefix_size = F.greatest(F.size("tokens") - min_overlap + 1, F.lit(0))
    return (
        texts.select(
            "doc_id",
            "text_hash",
            F.size("words").cast("long").alias("n_words"),
            F.posexplode_outer(F.array_append(blocks, None)).alias(
                "block_number", "block"
            ),
        )
        .withColumn("tokens", F.array_intersect(F.lit(vocabulary), "block"))
        .select(
            "*",
            F.posexplode_outer(F.slice("tokens", 1, prefix_size)).alias(
                "place", "probe"
            ),
        )
    )


def _match_templates(probes: DataFrame, index: DataFrame, stride: int) -> DataFrame:
    """Return one row per matching (block, template), plus the sentinel rows with a null `match`."""
    required_overlap = F.col("needed")
    template_size = F.size("template_tokens")
    overlap_upper_bound = F.least(
        F.size("tokens") - F.col("place"), template_size - F.col("template_place")
    )
    common_tokens = F.array_intersect("template_tokens", "tokens")
    join_conditions = [
        F.col("probe") == F.col("token"),
        F.size("tokens") >= required_overlap,
        overlap_upper_bound >= required_overlap,
        F.size(common_tokens) >= required_overlap,
        # A pair joins once per shared prefix token. Keep only the first to avoid duplicates.
        F.get(common_tokens, 0) == F.col("token"),
    ]
    block_start = F.col("block_number").cast("long") * stride
    match = F.struct(
        block_start.alias("block_start"),
        "label",
        "notice",
        (F.size(common_tokens) / template_size).alias("containment"),
        F.transform(
            _exact_match_offsets(stride), lambda offset: block_start + offset
        ).alias("places"),
    )
    is_match = F.col("token").isNotNull()
    return (
        probes.join(index, join_conditions, "left")
        .filter(is_match | F.col("block").isNull())
        .select(
            "doc_id", "text_hash", "n_words", F.when(is_match, match).alias("match")
        )
    )


def _exact_match_offsets(stride: int) -> Column:
    return F.filter(
        F.sequence(F.lit(0), F.lit(stride - 1)),
        lambda offset: F.slice("block", offset + 1, F.size("phrase"))
        == F.col("phrase"),
    )


def _group_matches_by_document(matches: DataFrame) -> DataFrame:
    """Aggregate matches per document, then restore duplicate input rows merged by the grouping."""
    return (
        matches.groupBy("doc_id", "text_hash", "n_words")
        .agg(
            F.array_sort(F.collect_set("match")).alias("matches"),
            F.count_if(F.col("match").isNull()).cast("int").alias("copies"),
        )
        .withColumn("copy", F.explode(F.array_repeat(F.lit(True), "copies")))
        .select("doc_id", "n_words", "matches")
    )
