"""Writes are idempotent and atomic, and a process only ever deletes its own writes."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, create_df, post, collect_rows
from trendlens.session import with_spark_conf
from trendlens.sources import written
from trendlens.sources.post_table import PostTable
from trendlens.sources.scratch import ScratchSpace, new_scratch_path
from trendlens.sources.written import KeyedTable, Table

KEY_VALUE_SCHEMA = "key string, value bigint"


@pytest.fixture
def pairs(spark):
    return lambda **values: create_df(
        spark, [{"key": k, "value": v} for k, v in values.items()], KEY_VALUE_SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA))


def content(table):
    return sorted(collect_rows(table.read()))


def test_append_is_idempotent_per_write_name(table, pairs):
    assert content(table) == []
    for name, value in [("batch-1", 1), ("1", 2), ("batch-1", 3)]:
        table.append(pairs(a=value), name)
    assert content(table) == [("a", 1), ("a", 2)]

    table.compact()
    table.append(pairs(a=4), "batch-1")
    assert content(table) == [("a", 1), ("a", 2)]
    assert len(table.log.current()) == 1


def test_failed_replace_leaves_table_readable(table, pairs):
    table.append(pairs(a=1), "first")
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            table.read().withColumn("value", F.raise_error("stopped")), "double"
        )
    assert content(table) == [("a", 1)]

    table.replace(table.read().withColumn("value", F.col("value") * 2), "double")
    assert content(table) == [("a", 2)]


def test_uncommitted_data_is_not_read(table, pairs):
    with pytest.raises(KeyboardInterrupt), table.log.begin("cut") as write:
        pairs(a=1).write.parquet(table.log.path_of(write))
        raise KeyboardInterrupt
    table.append(pairs(a=2), "cut")
    assert content(table) == [("a", 2)]


def test_rejects_path_traversal_in_write_name(table, pairs):
    with pytest.raises(ValueError, match="name"):
        table.append(pairs(a=1), "../elsewhere")


def test_prune_keeps_previous_version_and_writes_from_other_processes(
    spark, table, pairs
):
    Table(spark, table.log.path, StructType.fromDDL(KEY_VALUE_SCHEMA)).replace(
        pairs(a=0), "foreign"
    )
    for i in range(1, 5):
        table.replace(pairs(a=i), f"own-{i}")
        table.log.prune()
    remaining_writes = [
        path.name.split("-", 2)[2] for path in Path(table.log.path).glob("write=*")
    ]
    assert sorted(remaining_writes) == ["foreign", "own-3", "own-4"]


def test_initial_data_is_included_and_never_modified(spark, tmp_path, pairs):
    initial_path = str(tmp_path / "initial")
    pairs(a=1).write.parquet(initial_path)
    initial_df = spark.read.parquet(initial_path)
    table = Table(
        spark,
        str(tmp_path / "table"),
        StructType.fromDDL(KEY_VALUE_SCHEMA),
        lambda: initial_df,
    )
    table.append(pairs(b=2), "more")
    assert content(table) == [("a", 1), ("b", 2)]
    table.compact()
    assert content(table) == [("a", 1), ("b", 2)]
    assert collect_rows(spark.read.parquet(initial_path)) == [("a", 1)]


@pytest.mark.parametrize(("version", "expected_a"), [(None, 3), ("value", 9)])
def test_upserts_survive_compaction(
    spark, tmp_path, monkeypatch, pairs, version, expected_a
):
    monkeypatch.setattr(written, "MAX_WRITES", 3)
    table = KeyedTable(
        spark, str(tmp_path), StructType.fromDDL(KEY_VALUE_SCHEMA), ["key"], version
    )
    for batch_id, batch_df in enumerate(
        [pairs(a=1, b=1), pairs(a=9), pairs(a=9, c=1), pairs(a=3)]
    ):
        table.append(batch_df, f"batch-{batch_id}")
    assert content(table) == [("a", expected_a), ("b", 1), ("c", 1)]
    assert len(table.log.current()) == 2


def test_posts_are_partitioned_by_utc_date(spark, tmp_path):
    table = PostTable(spark, str(tmp_path))
    posts_df = create_df(spark, [post("early", "00:30"), post("undated", None)])
    table.append(posts_df, "first")
    partitions = {path.name for path in tmp_path.glob("post_date=*")}
    assert partitions == {
        "post_date=2024-01-30",
        "post_date=__HIVE_DEFAULT_PARTITION__",
    }
    assert_same_rows(
        collect_rows(table.read().select(posts_df.columns)), collect_rows(posts_df)
    )


def test_scratch_tables_are_saved_under_checkpoint_dir(spark):
    saved_df = ScratchSpace(spark, "test").save(spark.range(3))
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert saved_df.count() == 3 and all(
        file.startswith(checkpoint_uri) for file in saved_df.inputFiles()
    )


def test_scratch_space_deletes_only_its_own_tables(spark):
    def exists(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    external_df = ScratchSpace(spark, "test").save(spark.range(3))
    with ScratchSpace(spark, "test") as scratch:
        first_df = scratch.advance(external_df, external_df)
        second_df = scratch.advance(first_df, first_df)
        assert [exists(df) for df in (external_df, first_df, second_df)] == [
            True,
            False,
            True,
        ]
    assert exists(external_df) and not exists(second_df)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_with_spark_conf_does_not_modify_caller_session(spark):
    SparkSession.builder.config("spark.executor.memory", "1g").getOrCreate()
    conf_before = spark.conf.getAll
    tuned_df = with_spark_conf(spark.range(3), {"spark.sql.shuffle.partitions": "3"})
    assert (
        tuned_df.count() == 3
        and tuned_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "3"
    )
    assert spark.conf.getAll == conf_before


def test_in_progress_merge_is_not_listed_as_superseded(table, pairs):
    for name in "abc":
        table.append(pairs(a=1), name)
    first_write, _, latest_write = table.log.current()
    with table.log.begin(
        "merge", first_write.since, before=latest_write
    ) as merge_write:
        pairs(a=2).write.parquet(table.log.path_of(merge_write))
        assert table.superseded() == []
    assert len(table.superseded()) == 2 and content(table) == [("a", 1), ("a", 2)]
