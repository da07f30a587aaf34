"""Tests for the pipeline stages on documents with injected defects. All texts are synthetic."""

import random
from unittest import mock

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import apply_random_edits, generate_words, table
from tests.support import assert_same_rows, collect_rows
from trendlens.llm.tables import CORPUS_TABLES


def write_tables(spark, data_dir, texts, benchmark_rows):
    rows = [(doc_id, text, "xx", "web", len(text or "")) for doc_id, text in texts]
    table(spark, CORPUS_TABLES["documents"], rows).write.parquet(
        str(data_dir / "documents.parquet")
    )
    table(spark, CORPUS_TABLES["benchmark"], benchmark_rows).write.parquet(
        str(data_dir / "benchmark.parquet")
    )


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(9)
    clean = [generate_words(rng, 200) for _ in range(30)]
    benchmark_item = generate_words(rng, 40)
    clean.append(generate_words(rng, 20_000))
    duplicates = [
        clean[0],
        apply_random_edits(rng, clean[1], 1),
        apply_random_edits(rng, clean[-1], 40),
    ]
    contaminated = [
        generate_words(rng, 90) + benchmark_item,
        apply_random_edits(rng, benchmark_item, 6) + generate_words(rng, 90),
    ]
    texts = [
        *enumerate(clean),
        (5, clean[5]),
        *enumerate(duplicates, 200),
        *enumerate(contaminated, 300),
    ]
    texts = [(doc_id, " ".join(words)) for doc_id, words in texts]
    texts += [
        (100, None),
        (101, ""),
        (102, "12 34 !!"),
        (None, " ".join(generate_words(rng, 50))),
    ]
    write_tables(spark, tmp_path, texts, [(1, " ".join(benchmark_item))])

    docs_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    removed_ids_by_stage = [[100, 101, 102], [5, 200, 201, 202], [300, 301]]
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        input_df, docs_df = docs_df, spark.read.parquet(str(tmp_path / name))
        assert (
            docs_df.schema == input_df.schema and docs_df.exceptAll(input_df).isEmpty()
        )
        assert (
            sorted(row.doc_id for row in input_df.exceptAll(docs_df).collect())
            == removed_ids
        )

    packed_df = corpus_pipeline.run(spark, str(tmp_path)).filter("piece = 0")
    assert sorted(collect_rows(packed_df.select("doc_id")), key=str) == sorted(
        collect_rows(docs_df.select("doc_id")), key=str
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.identify_languages, [4, 4, 5, None]),
        (corpus_pipeline.remove_near_duplicates, [1, 2, 3, 4, None]),
        (corpus_pipeline.decontaminate, [1, 2, 3, 4, 4, 5, None]),
        (corpus_pipeline.pack, [1, 2, 3, 4, 4, 5, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, stage, kept):
    text = " ".join(generate_words(random.Random(3), 60))
    rows = [
        (1, None, None, None, None),
        (2, "", "xx", "web", 0),
        (3, " \n", "xx", None, 2),
    ]
    rows += [(4, text, "xx", "web", len(text))] * 2
    rows += [(5, text, None, None, None), (None, text, "xx", "web", None)]
    write_tables(spark, tmp_path, [], [])
    result_df = stage(
        spark, table(spark, CORPUS_TABLES["documents"], rows), str(tmp_path)
    )
    assert_same_rows(
        collect_rows(result_df.select("doc_id")), [(doc_id,) for doc_id in kept]
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_limits_batch_size_without_modifying_caller_session(
    spark, tmp_path, stage
):
    def get_max_batch_bytes(session):
        def measure_batches(batches):
            for batch in batches:
                yield pa.record_batch({"size": [batch.nbytes]})

        texts_df = session.range(500, numPartitions=1).selectExpr(
            "repeat('x', 500) as text"
        )
        return max(
            row.size
            for row in texts_df.mapInArrow(measure_batches, "size long").collect()
        )

    byte_limit = 4096
    write_tables(spark, tmp_path, [(1, "a few words")], [])
    docs_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    with mock.patch("trendlens.llm.batches.BLOCK_BYTES", byte_limit):
        result_df = stage(spark, docs_df, str(tmp_path))
    assert (
        get_max_batch_bytes(result_df.sparkSession)
        < 2 * byte_limit
        < get_max_batch_bytes(spark)
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
