"""Test the sketch-based Jaccard join against a brute-force pairwise comparison."""

import itertools
import random
from fractions import Fraction
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, apply_random_edits, generate_words
from tests.support import assert_same_rows, collect_rows
from trendlens.llm import jaccard_join
from trendlens.llm.jaccard_join import drop_near_duplicates, find_similar_groups
from trendlens.llm.parity_sketch import (
    SimilarityRule,
    build_bit_sketches,
    sketch_cell_signatures,
    hamming_distances,
)
from trendlens.llm.queries import near_copy_groups
from trendlens.session import with_spark_conf
from trendlens.sources.scratch import ScratchSpace

STRICT_RULE = SimilarityRule(3, Fraction(9, 10))


def build_shingles(text, width):
    words = tuple((text or "").encode().lower().split())
    return frozenset(
        words[n : n + width] for n in range(max(len(words) - width + 1, 1)) if words
    )


def brute_force_similar_pairs(rows, rule):
    shingle_sets = [
        (doc_id, build_shingles(text, rule.shingle_words)) for doc_id, text in rows
    ]
    shingle_sets = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    for (id_a, shingles_a), (id_b, shingles_b) in itertools.combinations(
        shingle_sets, 2
    ):
        overlap = len(shingles_a & shingles_b)
        if overlap and overlap >= rule.min_similarity * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            yield id_a, id_b, overlap / len(shingles_a | shingles_b)


def brute_force_similar_groups(rows, rule):
    group_by_id = {doc_id: {doc_id} for doc_id, _ in rows}
    for id_a, id_b, _ in brute_force_similar_pairs(rows, rule):
        if id_b not in group_by_id[id_a]:
            merged = group_by_id[id_a] | group_by_id[id_b]
            group_by_id.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(build_shingles(text, rule.shingle_words)),
            min(group_by_id[doc_id]),
        )
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def rows():
    """Variants above and below the thresholds, a transitive chain, a shared passage and edge cases."""
    rng, texts = random.Random(5), []
    for length in (4, 9, 17, 33, 62, 66, 130, 260):
        base_words, max_edits = generate_words(rng, length), 1 + length // 25
        texts += [
            apply_random_edits(rng, base_words, rng.randint(0, max_edits))
            for _ in range(25)
        ]
        texts += [
            base_words[: length - num_trimmed]
            for num_trimmed in range(0, length // 3, 1 + length // 30)
        ]
    chain = generate_words(rng, 400)
    passage = generate_words(rng, 60)
    texts += [chain[start : start + 100] for start in range(0, 300, 4)]
    texts += [passage + generate_words(rng, rng.randint(1, 30)) for _ in range(60)]
    long_doc = generate_words(rng, 30_000)
    texts = [
        " ".join(words)
        for words in [*texts, long_doc, apply_random_edits(rng, long_doc, 50)]
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "One",
        " oNE\t",
        "É x",
        "é x",
        "a a a a a a",
        "a " * 50,
    ]
    rng.shuffle(texts)
    doc_rows = list(enumerate(texts, start=-5))
    return [*doc_rows, doc_rows[0], (None, texts[1]), (None, texts[1]), (7, texts[200])]


def test_keeps_one_unchanged_row_per_group(spark, rows):
    input_df = create_documents_df(spark, rows[:-1])
    deduplicated_df = drop_near_duplicates(input_df)
    group_ids = {
        group_id
        for _, _, group_id in brute_force_similar_groups(rows[:-1], SimilarityRule())
    }
    assert_same_rows(
        collect_rows(deduplicated_df.select("doc_id")),
        [(doc_id,) for doc_id in [*group_ids, None]],
    )
    assert (
        deduplicated_df.schema.names == input_df.schema.names
        and deduplicated_df.exceptAll(input_df).isEmpty()
    )


def generate_near_duplicate_pairs(num_pairs):
    """Generate synthetic documents where each odd ID is a near-duplicate of the preceding even ID."""
    rng = random.Random(7)
    texts = [" ".join(generate_words(rng, 100)) for _ in range(num_pairs)]
    return list(enumerate(text + suffix for text in texts for suffix in ("", " more")))


def test_computes_partition_signatures_in_bounded_batches(spark):
    rows = generate_near_duplicate_pairs(150)
    byte_limit = 4096
    original_sign = jaccard_join._sign
    oversized_batches = spark.sparkContext.accumulator(0)
    rows_seen = spark.sparkContext.accumulator(0)

    def sign_spy(batches, **kwargs):
        for batch in batches:
            rows_seen.add(len(batch))
            oversized_batches.add(int(batch["text"].nbytes > 2 * byte_limit))
            yield from original_sign([batch], **kwargs)

    with (
        mock.patch("trendlens.llm.batches.BLOCK_BYTES", byte_limit),
        mock.patch.object(jaccard_join, "_sign", sign_spy),
    ):
        groups_df = find_similar_groups(create_documents_df(spark, rows))
    assert (rows_seen.value, oversized_batches.value) == (len(rows), 0)
    assert groups_df.sparkSession is spark
    assert_same_rows(
        collect_rows(groups_df), brute_force_similar_groups(rows, SimilarityRule())
    )


def test_id_table_file_count_does_not_exceed_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    rows = generate_near_duplicate_pairs(150)
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": str(3 * parallelism),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    file_counts, original_save = [], ScratchSpace.save

    def save_spy(scratch, df):
        saved_df = original_save(scratch, df)
        if "signatures" not in saved_df.columns:
            file_counts.append(len(saved_df.inputFiles()))
        return saved_df

    with mock.patch.object(ScratchSpace, "save", save_spy):
        groups_df = find_similar_groups(
            with_spark_conf(create_documents_df(spark, rows), many_partitions_conf)
        )
    assert max(file_counts) <= parallelism
    assert_same_rows(
        collect_rows(groups_df), brute_force_similar_groups(rows, SimilarityRule())
    )


def test_sample_document_groups_match_brute_force(spark, sample_dir):
    sample_rows = collect_rows(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    assert_same_rows(
        collect_rows(near_copy_groups(spark, sample_dir)),
        brute_force_similar_groups(sample_rows, STRICT_RULE),
    )


def test_empty_input_returns_no_groups(spark):
    assert find_similar_groups(create_documents_df(spark, [])).collect() == []


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    shared=st.integers(1, 700),
    split=st.floats(0, 1),
    similarity=st.sampled_from([0.3, 0.5, 0.8, 0.9, 1]),
    seed=st.integers(0, 2**32),
)
def test_sketches_keep_pairs_at_similarity_threshold(shared, split, similarity, seed):
    rule = SimilarityRule(5, similarity)
    num_different = rule.reach(shared)
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, shared + num_different, np.uint64
    )
    num_left_only = int(split * num_different)
    left = np.sort(hashes[: num_left_only + shared])
    right = np.sort(hashes[num_left_only:])

    sketches = build_bit_sketches([left, right], rule)
    assert hamming_distances(sketches[:1], sketches[1])[0] <= num_different
    assert num_different <= rule.max_difference(len(left) + len(right))
    band = min(set(rule.bands(len(left))) & set(rule.bands(len(right))))
    common_signatures = np.intersect1d(
        sketch_cell_signatures(left, band, rule),
        sketch_cell_signatures(right, band, rule),
    )
    assert len(common_signatures) > rule.spare_cells(band)
