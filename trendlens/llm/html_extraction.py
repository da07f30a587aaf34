"""Extract the main text of web pages by removing content repeated across a host's pages.

The token streams of a host's pages are concatenated, a suffix array finds long substrings shared by
distinct pages, and blocks covered by those substrings are removed as boilerplate. Unique text is
kept unless the markup flags it as boilerplate. That check is needed because reader comments are
also unique, and a host may have only one page.

Article text can also repeat, through duplicate pages and quotations. A covered block is therefore
removed only if it is outside the page's main slot and in a template slot that mostly repeats, or if
it appears on nearly every page of the site among otherwise varying text.

Large hosts are split into shards. Page counts per token window (n-gram) and then sums per slot are
aggregated across shards, so each page is classified using host-wide statistics. Most windows occur
in only one shard, so short digests are exchanged first to filter those out before counting.
"""

from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.algorithms.skew import lookup_join
from trendlens.llm.batches import (
    sizes_to_offsets,
    find,
    sizes_to_segment_ids,
    concat_ranges,
    build_record_batch,
    release_memory,
    find_run_starts,
    find_runs,
    to_spark_schema,
    build_arrow_table,
    sanitize_text,
    text_slices,
)
from trendlens.llm.html_blocks import parse_page_blocks
from trendlens.llm.suffix_array import max_shared_page_counts
from trendlens.llm.urls import url_host
from trendlens.llm.words import ngram_hashes, mix64, tokenize_on_whitespace
from trendlens.session import shuffle_partitions, with_spark_conf
from trendlens.sources.scratch import ScratchSpace

_BLOCK_TYPE = pa.struct(
    {"text": pa.string(), "slot": pa.int64(), "is_furniture": pa.bool_()}
)
_SHARD_FIELDS = {"host": pa.int64(), "shards": pa.int64(), "shard": pa.int64()}
_PARSED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        **_SHARD_FIELDS,
        "blocks": pa.list_(_BLOCK_TYPE),
    }
)
_SHARD_SCHEMA = pa.schema({**_SHARD_FIELDS, "pages": pa.binary()})
_COUNTS_SCHEMA = pa.schema(
    {
        "host": pa.int64(),
        "shard": pa.int64(),
        "bucket": pa.int64(),
        "counts": pa.binary(),
    }
)
_SHARD_STATS_SCHEMA = pa.schema(
    [
        *_SHARD_SCHEMA,
        ("host_pages", pa.int64()),
        ("blocks", pa.binary()),
        ("sharers", pa.binary()),
    ]
)
_EXTRACTED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "n_chars": pa.int64(),
        "n_repeated_blocks": pa.int64(),
        "n_marked_blocks": pa.int64(),
    }
)
# Sentinel window key, counted once per non-empty page, so its total is the host's page count.
_PAGE_COUNT_KEY = np.uint64(0)
# A host's digest space has 2**_DIGEST_BITS values per shard. A collision only costs an extra count.
_DIGEST_BITS = 23
# Number of host-wide aggregations that `_detect_boilerplate` requests.
_AGGREGATION_STEPS = 3
# Large shuffles run in passes, with one on disk at a time. `_PASS_SHARDS` is the minimum per pass.
_MAX_PASSES, _PASS_SHARDS = 6, 40
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class BoilerplateRule:
    """Boilerplate detection thresholds and shard size limits.

    A block is covered if at least `min_cover` of its tokens are in substrings of `min_tokens` or
    more that also occur on another page. It is site-wide if they occur on at least `site_share` of
    the pages and on at least `site_pages` pages. Large hosts are split into shards of at most
    roughly `shard_pages` pages and `shard_bytes` of HTML, which does not change the result.
    Substrings are compared across shards by their 64-bit hashes.
    """

    min_tokens: int = 8
    min_cover: float = 0.8
    site_share: float = 0.8
    site_pages: int = 5
    shard_pages: int = 256
    shard_bytes: int = 8 * 2**20


@dataclass(frozen=True)
class _RepetitionStats:
    """Statistics for classifying a shard's blocks. `sharers` counts the pages sharing each token."""

    page: np.ndarray
    slots: np.ndarray
    sizes: np.ndarray
    unmarked_bytes: np.ndarray
    sharers: np.ndarray
    host_pages: int


def extract_main_text(
    pages: DataFrame, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Return `page_id`, `url`, the main `text` and `n_chars` for each (page_id, url, html) row.

    Blocks are joined in page order, separated by a blank line. `n_repeated_blocks` counts blocks
    removed as repeated, and `n_marked_blocks` counts additional blocks removed based on markup.
    Null or empty HTML and pages without main text produce an empty string. Pages whose URL has no
    host are compared with each other. Duplicate input rows produce duplicate output rows, and
    duplicate pages keep their article text.
    """
    pages = pages.select(
        F.col("page_id").cast("long"), "url", sanitize_text("html").alias("html")
    )
    pages = pages.withColumn("host", url_host("url"))
    shards_by_count = F.count("*") / rule.shard_pages
    shards_by_size = F.sum(F.octet_length("html")) / rule.shard_bytes
    hosts = pages.groupBy("host").agg(
        F.ceil(F.greatest(shards_by_count, shards_by_size)).alias("shards")
    )
    large_hosts = ScratchSpace(pages.sparkSession, "hosts").save(
        hosts.filter(F.col("shards") > 1)
    )
    shard_id = F.pmod(F.xxhash64("page_id", "url", "html"), F.col("shards"))

    def extract_host(host_table: pa.Table) -> pa.Table:
        return _extract_unsharded(host_table, rule)

    shard_cols = F.xxhash64("host").alias("host"), "shards", shard_id.alias("shard")
    pages = lookup_join(pages, large_hosts, ["host"], "left")
    pages = pages.select("page_id", "url", *shard_cols, "html")
    unsharded = pages.filter(F.col("shards").isNull()).mapInArrow(
        _parse_pages, to_spark_schema(_PARSED_SCHEMA)
    )
    texts = unsharded.groupBy("host").applyInArrow(
        extract_host, to_spark_schema(_EXTRACTED_SCHEMA)
    )
    num_shards = large_hosts.agg(F.sum("shards")).first()[0]
    if not num_shards:
        return texts
    return texts.union(
        _extract_sharded(pages.filter(F.col("shards").isNotNull()), num_shards, rule)
    )


def _extract_sharded(
    pages: DataFrame, num_shards: int, rule: BoilerplateRule
) -> DataFrame:
    """Extract the main text for large hosts, which have `num_shards` shards in total.

    Each shard is serialized into a single row that is not shuffled again.
    """

    def serialize_shard(shard: pa.Table) -> pa.Table:
        shard_cols = {name: shard[name][:1].to_pylist() for name in _SHARD_FIELDS}
        return build_arrow_table(
            _SHARD_SCHEMA,
            **shard_cols,
            pages=[_serialize_table(shard.drop_columns(list(_SHARD_FIELDS)))],
        )

    def map_shards(
        df: DataFrame, step: Callable[[dict], pa.Table], schema: pa.Schema
    ) -> DataFrame:
        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx in range(len(batch)):
                    yield from step(batch.slice(row_idx, 1).to_pylist()[0]).to_batches()
                release_memory()

        return df.mapInArrow(process_batches, to_spark_schema(schema))

    def filter_to_pass(df: DataFrame, number: int) -> DataFrame:
        return df.filter(F.pmod(F.xxhash64(*keys), F.lit(passes)) == number)

    def exchange_counts(
        shard_dfs: list[DataFrame], step: Callable, passes: int
    ) -> DataFrame:
        counts = []
        for number in range(passes):
            count_fn = partial(step, number=number, passes=passes, rule=rule)
            local_counts = reduce(
                DataFrame.union,
                [map_shards(df, count_fn, _COUNTS_SCHEMA) for df in shard_dfs],
            )
            counts.append(
                window_scratch.save(_aggregate_other_shard_counts(local_counts))
            )
        return window_scratch.read(*counts)

    pages = with_spark_conf(pages, _SHUFFLE_CLEANUP_CONF)
    spark = pages.sparkSession
    keys = ["host", "shard"]
    passes = min(max(num_shards // _PASS_SHARDS, 1), _MAX_PASSES)
    num_partitions = max(
        num_shards // (passes * _PASS_SHARDS), spark.sparkContext.defaultParallelism
    )
    num_partitions = min(num_partitions, shuffle_partitions(spark))
    shard_scratch = ScratchSpace(spark, "shards")
    pass_dfs = []
    with ScratchSpace(spark, "windows") as window_scratch:
        for number in range(passes):
            parsed = filter_to_pass(pages, number).mapInArrow(
                _parse_pages, to_spark_schema(_PARSED_SCHEMA)
            )
            parsed = parsed.repartition(num_partitions, *keys).groupBy(keys)
            serialized = parsed.applyInArrow(
                serialize_shard, to_spark_schema(_SHARD_SCHEMA)
            )
            pass_dfs.append(
                shard_scratch.save_bucketed(serialized, num_partitions, keys)
            )
        digests = exchange_counts(
            pass_dfs, _list_digests, (passes + 2) // 3
        ).repartition(num_partitions, *keys)
        digests = window_scratch.save_bucketed(
            _group_counts_by_shard(digests, "digests"), num_partitions, keys
        )
        with_digests = [
            pass_df.join(digests.hint("merge"), keys, "left") for pass_df in pass_dfs
        ]
        window_counts = exchange_counts(with_digests, _count_windows, (passes + 2) // 3)
        for number, pass_df in enumerate(pass_dfs):
            other_counts = _group_counts_by_shard(
                filter_to_pass(window_counts, number).repartition(
                    num_partitions, *keys
                ),
                "windows",
            )
            with_counts = pass_df.join(other_counts.hint("merge"), keys, "left")
            with_stats = map_shards(
                with_counts,
                partial(_compute_shard_stats, rule=rule),
                _SHARD_STATS_SCHEMA,
            )
            pass_dfs[number] = shard_scratch.advance(pass_df, with_stats)

    shards = shard_scratch.read(*pass_dfs)
    totals = shards.select(keys)
    for step in range(_AGGREGATION_STEPS):
        with_totals = lookup_join(shards, totals, keys) if step else shards
        partial_sums = map_shards(
            with_totals.drop("pages"),
            partial(_sum_slots, step=step, rule=rule),
            _COUNTS_SCHEMA,
        )
        other_counts = _group_counts_by_shard(
            _aggregate_other_shard_counts(partial_sums), f"sums{step}"
        )
        totals = shard_scratch.advance(totals, totals.join(other_counts, keys, "left"))
    return map_shards(
        lookup_join(shards, totals, keys),
        partial(_extract_shard, rule=rule),
        _EXTRACTED_SCHEMA,
    )


def _aggregate_other_shard_counts(counts: DataFrame) -> DataFrame:
    """For each shard's keys, sum the counts from the host's other shards, omitting zero totals."""
    return counts.groupBy("host", "bucket").applyInArrow(
        _sum_bucket_counts, to_spark_schema(_COUNTS_SCHEMA)
    )


def _group_counts_by_shard(counts: DataFrame, output_col: str) -> DataFrame:
    return counts.groupBy("host", "shard").agg(
        F.collect_list("counts").alias(output_col)
    )


def _hash_partition_counts(
    shard: dict, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Partition a shard's counts by hashed key into as many buckets as the host has shards."""
    buckets = ((keys >> _DIGEST_BITS) % shard["shards"]).astype(np.int64)
    buckets, payloads = _encode_counts_by_group(buckets, keys, counts)
    shard_cols = {
        name: np.full(len(buckets), shard[name]) for name in ("host", "shard")
    }
    return build_arrow_table(
        _COUNTS_SCHEMA, **shard_cols, bucket=buckets, counts=payloads
    )


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    keys, counts, sizes = _decode_counts(bucket["counts"].to_pylist())
    _, key_idx = np.unique(keys, return_inverse=True)
    other_counts = _sum_by_group(key_idx, counts)[key_idx] - counts
    is_shared = other_counts > 0
    shard_ids = np.repeat(bucket["shard"].to_numpy(), sizes)[is_shared]
    shard_ids, payloads = _encode_counts_by_group(
        shard_ids, keys[is_shared], other_counts[is_shared]
    )
    hosts = np.full(len(shard_ids), bucket["host"][0].as_py())
    return build_arrow_table(
        _COUNTS_SCHEMA, host=hosts, shard=shard_ids, counts=payloads
    )


def _encode_counts_by_group(
    groups: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, list[bytes]]:
    """Return the distinct groups, each with a compressed payload of delta-encoded keys and raw counts.

    Bytes are grouped by significance before compression, since the high bytes are mostly zero.
    """
    order = np.argsort(groups, kind="stable")
    keys, (starts, sizes) = keys[order], find_runs(groups[order])
    deltas = keys - np.roll(keys, 1)
    deltas[starts] = keys[starts]
    byte_planes = (
        np.column_stack([deltas, counts[order].astype(np.uint64)]).view(np.uint8).T
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(byte_planes[:, start : start + size].tobytes())
        for start, size in zip(starts, sizes)
    ]
    return groups[order[starts]], payloads


def _decode_counts(payloads: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode payloads into concatenated keys and counts, plus the number of entries per payload."""
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = [
        np.frombuffer(decompress(payload), np.uint8).reshape(16, -1)
        for payload in payloads
    ]
    sizes = np.array([planes.shape[1] for planes in byte_planes])
    deltas, counts = np.hstack(byte_planes).T.copy().view(np.uint64).T
    prefix_sums = deltas.cumsum()
    keys = prefix_sums - np.repeat(
        (prefix_sums - deltas)[sizes_to_offsets(sizes)[:-1]], sizes
    )
    return keys, counts.astype(np.int64), sizes


def _lookup_counts(payloads: list[bytes] | None, keys: np.ndarray) -> np.ndarray:
    """Look up `keys` in payloads from `_aggregate_other_shard_counts`, defaulting to zero."""
    result = np.zeros(len(keys), np.int64)
    if payloads:
        decoded_keys, counts, _ = _decode_counts(payloads)
        order = np.argsort(decoded_keys)
        found, positions = find(decoded_keys[order], keys)
        result[found] = counts[order[positions]]
    return result


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _deserialize_table(payload: bytes) -> pa.Table:
    return pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["html"]):
            passthrough_cols = {
                name: batch[name][row_slice]
                for name in ("page_id", "url", *_SHARD_FIELDS)
            }
            blocks = [
                parse_page_blocks(page_html)
                for page_html in batch["html"][row_slice].to_pylist()
            ]
            yield build_record_batch(_PARSED_SCHEMA, **passthrough_cols, blocks=blocks)


def _hash_shard_windows(shard: dict, min_tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's hash and page index. Every page with a block has at least one window."""
    page_idx, texts, slots, _ = _flatten_blocks(_deserialize_table(shard["pages"]))
    if not len(page_idx):
        return np.zeros(0, np.uint64), page_idx
    tokens, sizes = _tokenize_blocks(texts, slots, min_tokens)
    window_hashes = ngram_hashes(tokens, min_tokens)
    token_page_idx = np.repeat(page_idx, sizes)
    within_page = np.flatnonzero(
        token_page_idx[: len(window_hashes)] == token_page_idx[min_tokens - 1 :]
    )
    return window_hashes[within_page], token_page_idx[within_page]


def _compute_window_digests(shard: dict, window_hashes: np.ndarray) -> np.ndarray:
    return window_hashes % (shard["shards"] << _DIGEST_BITS)


def _list_digests(
    shard: dict, number: int, passes: int, rule: BoilerplateRule
) -> pa.Table:
    """Return the shard's distinct window digests assigned to pass `number`."""
    digests = _compute_window_digests(
        shard, _hash_shard_windows(shard, rule.min_tokens)[0]
    )
    digests = np.sort(
        digests[(digests % 2**_DIGEST_BITS * passes) >> _DIGEST_BITS == number]
    )
    digests = digests[find_run_starts(digests)]
    return _hash_partition_counts(shard, digests, np.ones_like(digests))


def _count_windows(
    shard: dict, number: int, passes: int, rule: BoilerplateRule
) -> pa.Table:
    """Count distinct pages for each window in this pass whose digest also occurs in another shard."""
    window_hashes, page_idx = _hash_shard_windows(shard, rule.min_tokens)
    candidates = np.flatnonzero((window_hashes >> 48) % passes == number)
    candidates = candidates[
        _lookup_counts(
            shard["digests"], _compute_window_digests(shard, window_hashes[candidates])
        )
        > 0
    ]
    keys, window_idx = np.unique(window_hashes[candidates], return_inverse=True)
    window_page_pairs = np.sort(window_idx << 32 | page_idx[candidates])
    counts = np.bincount(window_page_pairs[find_run_starts(window_page_pairs)] >> 32)
    if number == 0:
        keys = np.append(keys, _PAGE_COUNT_KEY)
        counts = np.append(counts, len(find_run_starts(page_idx)))
    return _hash_partition_counts(shard, keys, counts)


def _compute_shard_stats(shard: dict, rule: BoilerplateRule) -> pa.Table:
    """Return the shard with its serialized `_RepetitionStats`, which are null if it has no blocks."""
    page_idx, texts, slots, is_markup_boilerplate = _flatten_blocks(
        _deserialize_table(shard["pages"])
    )
    passthrough_cols = {name: [shard[name]] for name in _SHARD_SCHEMA.names}
    if not len(page_idx):
        return build_arrow_table(_SHARD_STATS_SCHEMA, **passthrough_cols)
    stats = _compute_repetition_stats(
        page_idx, texts, slots, is_markup_boilerplate, rule.min_tokens, shard["windows"]
    )
    block_stats = {
        name: vars(stats)[name] for name in ("page", "slots", "sizes", "unmarked_bytes")
    }
    return build_arrow_table(
        _SHARD_STATS_SCHEMA,
        **passthrough_cols,
        host_pages=[stats.host_pages],
        blocks=[_serialize_table(pa.table(block_stats))],
        sharers=[_serialize_table(pa.table({"sharers": stats.sharers}))],
    )


def _sum_slots(shard: dict, step: int, rule: BoilerplateRule) -> pa.Table:
    """Return the shard's partial per-slot sums for the given step of `_detect_boilerplate`."""
    if shard["blocks"] is None:
        return _COUNTS_SCHEMA.empty_table()
    sums, slots = _replay_boilerplate_steps(shard, step, rule)
    return _hash_partition_counts(
        shard, _build_aggregation_keys(slots, len(sums)), sums.ravel()
    )


def _replay_boilerplate_steps(
    shard: dict, num_steps: int, rule: BoilerplateRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the output of `_detect_boilerplate` after `num_steps` and the shard's distinct slots."""
    block_stats = _deserialize_table(shard["blocks"])
    stats = _RepetitionStats(
        **{name: block_stats[name].to_numpy() for name in block_stats.column_names},
        sharers=_deserialize_table(shard["sharers"])["sharers"].to_numpy(),
        host_pages=shard["host_pages"],
    )
    detector = _detect_boilerplate(stats, rule)
    slots = np.unique(stats.slots)
    result = next(detector)
    for step in range(num_steps):
        other_sums = _lookup_counts(
            shard[f"sums{step}"], _build_aggregation_keys(slots, len(result))
        )
        result = detector.send(result + other_sums.reshape(result.shape))
    return result, slots


def _build_aggregation_keys(slots: np.ndarray, num_metrics: int) -> np.ndarray:
    """Return a hash key for each (metric, slot) pair."""
    return mix64(
        np.tile(mix64(slots.view(np.uint64)), num_metrics),
        sizes_to_segment_ids([len(slots)] * num_metrics),
    )


def _extract_shard(shard: dict, rule: BoilerplateRule) -> pa.Table:
    is_repeated = np.zeros(0, bool)
    if shard["blocks"] is not None:
        is_repeated, _ = _replay_boilerplate_steps(shard, _AGGREGATION_STEPS, rule)
    return _remove_boilerplate(_deserialize_table(shard["pages"]), is_repeated)


def _extract_unsharded(host_table: pa.Table, rule: BoilerplateRule) -> pa.Table:
    """Extract the main text for a single-shard host, whose local sums are already the host totals."""
    page_idx, texts, slots, is_markup_boilerplate = _flatten_blocks(host_table)
    if not len(page_idx) or page_idx[0] == page_idx[-1]:
        return _remove_boilerplate(host_table, np.zeros(len(page_idx), bool))
    detector = _detect_boilerplate(
        _compute_repetition_stats(
            page_idx, texts, slots, is_markup_boilerplate, rule.min_tokens
        ),
        rule,
    )
    result = next(detector)
    for _ in range(_AGGREGATION_STEPS):
        result = detector.send(result)
    return _remove_boilerplate(host_table, result)


def _flatten_blocks(
    shard: pa.Table,
) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Return each block's page index, text, slot and markup-based boilerplate flag.

    Flagged and unflagged blocks are assigned separate slots.
    """
    page_blocks = shard["blocks"].combine_chunks()
    texts, slots, is_markup_boilerplate = page_blocks.flatten().flatten()
    is_markup_boilerplate = is_markup_boilerplate.to_numpy(zero_copy_only=False)
    page_idx = sizes_to_segment_ids(page_blocks.value_lengths().to_numpy())
    return (
        page_idx,
        texts,
        2 * slots.to_numpy() + is_markup_boilerplate,
        is_markup_boilerplate,
    )


def _remove_boilerplate(shard: pa.Table, is_repeated: np.ndarray) -> pa.Table:
    """Build each page's text, excluding repeated blocks and blocks flagged by their markup."""
    page_idx, texts, _, is_markup_boilerplate = _flatten_blocks(shard)

    def count_per_page(mask: np.ndarray) -> np.ndarray:
        return np.bincount(page_idx[mask], minlength=len(shard))

    is_content = ~(is_repeated | is_markup_boilerplate)
    content_blocks = pa.ListArray.from_arrays(
        sizes_to_offsets(count_per_page(is_content)), texts.filter(is_content)
    )
    text = pc.binary_join(content_blocks, pa.scalar("\n\n", texts.type))
    return build_arrow_table(
        _EXTRACTED_SCHEMA,
        page_id=shard["page_id"].combine_chunks(),
        url=shard["url"].combine_chunks(),
        text=text,
        n_chars=pc.utf8_length(text),
        n_repeated_blocks=count_per_page(is_repeated),
        n_marked_blocks=count_per_page(is_markup_boilerplate & ~is_repeated),
    )


def _detect_boilerplate(
    stats: _RepetitionStats, rule: BoilerplateRule
) -> Generator[np.ndarray, np.ndarray, None]:
    """Identify the blocks of a shard that belong to the host's template.

    The first `_AGGREGATION_STEPS` yields are partial per-slot sums, one row per metric, and the
    caller must send back the host-wide totals. The final yield is a boolean mask over the blocks.
    """
    page_idx = stats.page
    sizes = stats.sizes
    page_counts = stats.sharers
    _, slot_idx = np.unique(stats.slots, return_inverse=True)
    starts = sizes_to_offsets(sizes)[:-1]

    def count_shared_tokens(min_pages: np.ndarray | float) -> np.ndarray:
        """Count the tokens in each block that are shared by at least `min_pages` pages."""
        return np.add.reduceat(page_counts >= min_pages, starts, dtype=np.int64)

    def sum_by_slot(*metrics: np.ndarray) -> np.ndarray:
        return np.array([_sum_by_group(slot_idx, metric) for metric in metrics])

    uniqueness = np.add.reduceat(1 / page_counts, starts) / sizes
    content_score = np.rint(1000 * uniqueness * stats.unmarked_bytes)
    site_wide_tokens = count_shared_tokens(
        max(rule.site_pages, rule.site_share * stats.host_pages)
    )
    sums = yield sum_by_slot(
        np.ones_like(sizes),
        sizes,
        content_score,
        count_shared_tokens(2),
        site_wide_tokens,
    )
    slot_blocks, slot_tokens, slot_score, slot_shared, slot_site_wide = sums[
        :, slot_idx
    ]

    # A page's main slot is whichever of its slots has the most distinct text across the host.
    is_main = (slot_score == _max_per_page(page_idx, slot_score)) & (slot_score > 0)
    # A slot that is secondary on other pages must not become the main slot of a page with no article.
    sums = yield sum_by_slot(is_main)
    in_main_slot = is_main & (2 * sums[0, slot_idx] >= slot_blocks)

    # If the articles themselves are mostly duplicated, boilerplate must occur on more pages than they do.
    is_duplicated = in_main_slot & (2 * slot_shared >= slot_tokens)
    article_copies = _max_per_page(
        page_idx, np.maximum.reduceat(page_counts, starts) * is_duplicated
    )
    repeated_tokens = count_shared_tokens(
        np.repeat(np.maximum(article_copies, 1) + 1, sizes)
    )
    sums = yield sum_by_slot(repeated_tokens)
    is_repeated = (repeated_tokens >= rule.min_cover * sizes) & (
        2 * sums[0, slot_idx] >= slot_tokens
    )
    is_site_wide = (site_wide_tokens >= rule.min_cover * sizes) & (
        2 * slot_site_wide < slot_tokens
    )
    yield (is_repeated & ~in_main_slot) | is_site_wide


def _sum_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    sums = np.zeros(groups.max() + 1, np.int64)
    np.add.at(sums, groups, values.astype(np.int64))
    return sums


def _max_per_page(page_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
    starts, sizes = find_runs(page_idx)
    return np.repeat(np.maximum.reduceat(values, starts), sizes)


def _tokenize_blocks(
    texts: pa.Array, slots: np.ndarray, min_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all blocks and the token count of each block.

    Each block's words are prefixed with a slot token. Short blocks are left-padded to `min_tokens`
    with that token, so they still match when the whole block recurs in the same slot.
    """
    words = tokenize_on_whitespace(texts)
    sizes = np.maximum(words.counts + 1, min_tokens)
    tokens = np.repeat(mix64(slots.view(np.uint64)), sizes)
    tokens[concat_ranges(sizes.cumsum() - words.counts, words.counts)] = words.hashes
    return tokens, sizes


def _compute_repetition_stats(
    page_idx: np.ndarray,
    texts: pa.Array,
    slots: np.ndarray,
    is_markup_boilerplate: np.ndarray,
    min_tokens: int,
    other_shard_payloads: list[bytes] | None = None,
) -> _RepetitionStats:
    """Count the host's pages that share each token, including counts from `other_shard_payloads`."""
    tokens, sizes = _tokenize_blocks(texts, slots, min_tokens)
    token_page_idx = np.repeat(page_idx, sizes)
    page_ends = np.flatnonzero(np.diff(token_page_idx, append=-1)) + 1
    stream = np.insert(tokens, page_ends, mix64((-page_ends).view(np.uint64)))
    other_counts, host_pages = 0, len(page_ends)
    if other_shard_payloads:
        counts = _lookup_counts(
            other_shard_payloads,
            np.append(ngram_hashes(stream, min_tokens), _PAGE_COUNT_KEY),
        )
        other_counts = np.pad(counts[:-1], (0, min_tokens - 1))
        host_pages += int(counts[-1])
    token_page_idx = np.insert(token_page_idx, page_ends, token_page_idx[page_ends - 1])
    page_counts = max_shared_page_counts(
        stream, token_page_idx, min_tokens, other_counts
    )
    page_counts = np.delete(page_counts, page_ends + np.arange(len(page_ends)))
    unmarked_bytes = pc.binary_length(texts).to_numpy() * ~is_markup_boilerplate
    return _RepetitionStats(
        page_idx, slots, sizes, unmarked_bytes, page_counts, host_pages
    )
