"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

1. Convert each document to a shingle set. Deduplicate identical sets, keeping one representative.
2. Emit each set's sketch cell signatures for one or two size bands. Sets that share a cell are
   candidate pairs (a pigeonhole join). Each set drops its most frequent cells, up to the number of
   spare cells for the band.
3. Group cells into neighbourhoods by their minimum set id. Every matching pair shares a
   neighbourhood, and each text is replicated to only a few.
4. Within tiles of bounded size, prune candidates by Hamming distance and verify the rest.

Words are split on ASCII whitespace, A-Z are lowercased, and shingles are compared as 64-bit
hashes. A text shorter than the shingle size produces a single shingle. A null or blank text has no
shingles and never matches. Rows with a null `doc_id` never match either. Rows that share a `doc_id`
are treated as one document.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.algorithms.skew import lookup_join
from trendlens.graphs.grouping import connected_components
from trendlens.llm.batches import (
    rows_to_record_batch,
    sizes_to_offsets,
    with_small_arrow_batches,
    coalesce_batches,
    concat_ranges,
    build_record_batch,
    find_runs,
    to_spark_schema,
    build_arrow_table,
    split_text_batches,
    sanitize_text,
    total_text_bytes,
)
from trendlens.llm.parity_sketch import (
    SimilarityRule,
    build_bit_sketches,
    sketch_cell_signatures,
    hamming_distances,
    build_shingle_sets,
    symmetric_difference_size,
)
from trendlens.session import shuffle_partitions
from trendlens.sources.scratch import ScratchSpace

# Approximate maximum number of documents and shingles per chunk of a neighbourhood.
CHUNK_DOCUMENTS = 1000
CHUNK_SHINGLES = 1_000_000
# Maximum number of sets bucketed per cell in each batch. Overflow ("crowd") rows are joined back
# later, so a hot cell shared by a third of the corpus does not overload a single task.
SETS_PER_CELL = 8

_SIGNING_BYTES = 8 * 2**20
_TEXT_BYTES_PER_BUCKET = 16 * 2**20
_TEXT_BYTES_PER_FILE = 128 * 2**20
_BANDS = 64
_ROWS_PER_BATCH = 10_000

_SIGNED = pa.schema(
    {
        "kind": pa.string(),
        "doc_id": pa.int64(),
        "set_id": pa.int64(),
        "set_check": pa.int64(),
        "n_shingles": pa.int64(),
        "cell": pa.int64(),
        "bucket": pa.int64(),
        "signatures": pa.list_(pa.int32()),
        "set_ids": pa.list_(pa.int64()),
    }
)
_SHARED = pa.schema(
    dict.fromkeys(["cell", "set_id", "frequency", "first_set"], pa.int64())
)
_ROOTS = pa.schema(
    {
        "neighbourhood": pa.int64(),
        "doc_id": pa.int64(),
        "root": pa.int64(),
        "loose": pa.bool_(),
    }
)
_LINKS = pa.schema(
    {"doc_id": pa.int64(), "other_id": pa.int64(), "similarity": pa.float64()}
)


class SimilarPairs(NamedTuple):
    """All matching pairs of distinct shingle sets, and the document-to-representative mapping."""

    links: DataFrame
    membership: DataFrame


def find_similar_groups(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each (doc_id, text) row.

    `component_id` is the minimum `doc_id` in the connected component. Documents already known to be
    connected are not compared, so the cost of a near-duplicate group is roughly linear in its size.
    """
    texts = _select_texts(documents)
    text_bytes = total_text_bytes(texts)
    scratch = _create_id_scratch(texts.sparkSession, text_bytes)
    sets, members = _find_neighbourhoods(texts, text_bytes, rule, scratch)

    # First compare within each chunk, including the neighbourhood's hub. Only documents still
    # disconnected from the hub (`loose`) need to be compared across chunks.
    all_chunks = F.sequence(F.lit(0), F.col("chunks") - 1)
    assigned_chunk = F.array(F.pmod(F.xxhash64("doc_id"), F.col("chunks")))
    chunks = members.withColumn("root", F.col("doc_id")).withColumn(
        "tile", F.explode(F.when(F.col("is_hub"), all_chunks).otherwise(assigned_chunk))
    )
    find_components = partial(_find_tile_components, rule=rule)
    roots = _repartition_and_save(
        _compare_per_tile(texts, chunks, rule, find_components, _ROOTS),
        "doc_id",
        scratch,
    )
    multi_chunk_members = members.filter(F.col("chunks") > 1).join(
        roots, ["neighbourhood", "doc_id"]
    )
    tiles = _build_comparison_tiles(
        multi_chunk_members.dropDuplicates(["neighbourhood", "doc_id"]), scratch
    )
    if not tiles.isEmpty():
        roots = roots.union(
            _compare_per_tile(texts, tiles, rule, find_components, _ROOTS)
        )

    links = roots.select("doc_id", "root").union(
        sets.select("doc_id", "representative")
    )
    components = _assign_component_ids(
        links.filter(F.col("doc_id") != F.col("root")), scratch
    )
    return lookup_join(sets, components, ["doc_id"], "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def find_similar_pairs(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> SimilarPairs:
    """Return all matching pairs. The output size can be quadratic in the number of documents.

    `links` holds pairs of representatives (`doc_id` < `other_id`) and their `similarity`.
    `membership` maps each row's `doc_id` to its `representative`, the minimum id with the same set.
    """
    texts = _select_texts(documents)
    text_bytes = total_text_bytes(texts)
    scratch = _create_id_scratch(texts.sparkSession, text_bytes)
    sets, members = _find_neighbourhoods(texts, text_bytes, rule, scratch)
    all_members = members.withColumns({"root": F.col("doc_id"), "loose": F.lit(True)})
    tiles = _build_comparison_tiles(all_members, scratch)
    links = _compare_per_tile(
        texts, tiles, rule, partial(_find_tile_pairs, rule=rule), _LINKS
    )
    return SimilarPairs(links.distinct(), sets.select("doc_id", "representative"))


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep one unmodified row, with the minimum `doc_id`, per group from `find_similar_groups`.

    All rows with a null `doc_id` are kept. Among rows that share an id, the longest text is kept.
    """
    duplicates = ScratchSpace(documents.sparkSession, "copies").save(
        find_similar_groups(documents, rule)
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id", (F.col("doc_id") == F.col("component_id")).alias("stays"))
        .count()
        .filter(~F.col("stays") | (F.col("count") > 1))
    )
    unique_rows = lookup_join(
        documents, duplicates.select("doc_id"), ["doc_id"], "left_anti"
    )
    repeated_ids = duplicates.filter("stays").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_rows
    repeated_rows = lookup_join(documents, repeated_ids, ["doc_id"], "left_semi")
    longest_row = F.max_by(F.struct("*"), F.struct(F.length("text"), "text"))
    return unique_rows.union(
        repeated_rows.groupBy("doc_id").agg(longest_row.alias("row")).select("row.*")
    )


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )


def _create_id_scratch(spark: SparkSession, text_bytes: int) -> ScratchSpace:
    """Create scratch space for id tables, which are far smaller than the text and need fewer files.

    Each file adds overhead: on a mounted directory, Hadoop may spawn several processes per file.
    """
    max_files = max(
        spark.sparkContext.defaultParallelism, text_bytes // _TEXT_BYTES_PER_FILE
    )
    return ScratchSpace(spark, "similar", max_files)


def _repartition_and_save(df: DataFrame, key: str, scratch: ScratchSpace) -> DataFrame:
    """Shuffle a small result before saving so the expensive upstream stage keeps its parallelism."""
    return scratch.save(df.repartition(scratch.max_files, key))


def _find_neighbourhoods(
    texts: DataFrame, text_bytes: int, rule: SimilarityRule, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return each row's set and `representative`, and the representatives in each neighbourhood."""
    spark = texts.sparkSession
    num_buckets = max(shuffle_partitions(spark), text_bytes // _TEXT_BYTES_PER_BUCKET)
    compute_signatures = partial(_sign, rule=rule, buckets_per_band=num_buckets)
    signatures = with_small_arrow_batches(texts).mapInArrow(
        compute_signatures, to_spark_schema(_SIGNED)
    )
    with ScratchSpace(spark, "sketches") as sketch_scratch, _create_id_scratch(
        spark, text_bytes
    ) as id_scratch:
        signatures = sketch_scratch.read(sketch_scratch.save(signatures))
        kind = F.col("kind")
        sets = scratch.save(
            _with_representatives(signatures.filter(kind == "set"), id_scratch)
        )
        shared = (
            signatures.filter(kind == "bucket")
            .select("bucket", "signatures", "set_ids")
            .groupBy("bucket")
            .applyInArrow(_find_shared_cells, to_spark_schema(_SHARED))
        )
        shared = _repartition_and_save(shared, "cell", id_scratch)
        hot_cells = (
            shared.filter(F.col("frequency") >= SETS_PER_CELL).drop("set_id").distinct()
        )
        overflow = (
            signatures.filter(kind == "crowd").select("cell", "set_id").distinct()
        )
        shared = shared.unionByName(
            lookup_join(overflow, id_scratch.save(hot_cells), ["cell"])
        )
        representatives = sets.filter(F.col("doc_id") == F.col("representative"))
        representatives = representatives.select(
            "set_id", "doc_id", "n_shingles"
        ).distinct()
        members = id_scratch.save(
            _filter_by_rare_cells(shared, rule).join(representatives, "set_id")
        )

        neighbourhoods = members.groupBy("neighbourhood").agg(
            _required_chunk_count(F.lit(True)).alias("chunks"),
            # The set with the most shared cells is the most likely to match the others.
            F.max_by("doc_id", F.struct("cells", F.bitwise_not("doc_id"))).alias("hub"),
            F.count("*").alias("size"),
        )
        neighbourhoods = id_scratch.save(
            neighbourhoods.filter(F.col("size") > 1).drop("size")
        )
        members = lookup_join(members, neighbourhoods, ["neighbourhood"])
        is_hub = (F.col("doc_id") == F.col("hub")).alias("is_hub")
        members = members.select(
            "neighbourhood", "doc_id", "n_shingles", "chunks", is_hub
        )
        return sets, scratch.save(members)


def _sign(
    batches: Iterator[pa.RecordBatch], rule: SimilarityRule, buckets_per_band: int
) -> Iterator[pa.RecordBatch]:
    """Yield shingle set digests ("set"), bucketed cells ("bucket") and overflow rows ("crowd")."""
    for batch in split_text_batches(
        coalesce_batches(batches, _SIGNING_BYTES), _SIGNING_BYTES
    ):
        sets = [
            shingles
            for sub_batch in split_text_batches([batch])
            for shingles in build_shingle_sets(sub_batch["text"], rule.shingle_words)
        ]
        digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64)
        yield _build_signature_batch(
            "set",
            doc_id=batch["doc_id"],
            set_id=digests[::2],
            set_check=digests[1::2],
            n_shingles=[len(shingles) for shingles in sets],
        )
        set_signatures = [
            (set_id, band, sketch_cell_signatures(sets[row], band, rule))
            for set_id, row in zip(*np.unique(digests[::2], return_index=True))
            if len(sets[row])
            for band in rule.bands(len(sets[row]))
        ]
        if set_signatures:
            yield from _bucket_signatures(set_signatures, buckets_per_band)


def _bucket_signatures(
    set_signatures: list[tuple], buckets_per_band: int
) -> Iterator[pa.RecordBatch]:
    """Group cells by bucket. A cell key is its bucket (including the band) and 32 signature bits."""
    set_ids, bands, signatures = zip(*set_signatures)
    sizes = [len(band_signatures) for band_signatures in signatures]
    signatures = np.concatenate(signatures).view(np.int64)
    buckets = (signatures >> 32) % buckets_per_band * _BANDS + np.repeat(bands, sizes)
    cells = buckets << 32 | signatures & 0xFFFFFFFF
    order = np.argsort(cells, kind="stable")
    cells = cells[order]
    set_ids = np.repeat(set_ids, sizes)[order]

    is_overflow = concat_ranges(0, find_runs(cells)[1]) >= SETS_PER_CELL
    yield _build_signature_batch(
        "crowd", cell=cells[is_overflow], set_id=set_ids[is_overflow]
    )
    cells = cells[~is_overflow]
    set_ids = set_ids[~is_overflow]
    starts, sizes = find_runs(cells >> 32)
    yield _build_signature_batch(
        "bucket",
        bucket=cells[starts] >> 32,
        signatures=pa.ListArray.from_arrays(
            sizes_to_offsets(sizes), cells.astype(np.int32)
        ),
        set_ids=pa.ListArray.from_arrays(sizes_to_offsets(sizes), set_ids),
    )


def _build_signature_batch(
    kind: str, **columns: np.ndarray | pa.Array | list
) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    return build_record_batch(_SIGNED, kind=pa.repeat(kind, num_rows), **columns)


def _find_shared_cells(bucket: pa.Table) -> pa.Table:
    """Return one row per (cell, set) for the cells in a bucket that are shared by multiple sets."""
    signatures = (
        bucket["signatures"].combine_chunks().flatten().to_numpy().view(np.uint32)
    )
    set_ids = bucket["set_ids"].combine_chunks().flatten().to_numpy()
    order = np.argsort(signatures)
    _, sizes = find_runs(signatures[order])
    order = order[np.repeat(sizes > 1, sizes)]
    order = order[np.lexsort([set_ids[order], signatures[order]])]
    order = order[
        np.union1d(find_runs(signatures[order])[0], find_runs(set_ids[order])[0])
    ]
    signatures = signatures[order]
    set_ids = set_ids[order]
    starts, sizes = find_runs(signatures)
    frequency = np.repeat(sizes, sizes)
    return build_arrow_table(
        _SHARED,
        cell=bucket["bucket"][0].as_py() << 32 | signatures.astype(np.int64),
        set_id=set_ids,
        frequency=frequency,
        first_set=np.repeat(set_ids[starts], sizes),
    ).filter(frequency > 1)


def _with_representatives(sets: DataFrame, scratch: ScratchSpace) -> DataFrame:
    digest_cols = ["set_id", "set_check"]
    duplicates = scratch.save(
        sets.filter(F.col("n_shingles") > 0)
        .groupBy(digest_cols)
        .agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("greatest"))
        .filter(F.col("least") < F.col("greatest"))
        .drop("greatest")
    )
    min_doc_id = F.when(F.col("least") < F.col("doc_id"), F.col("least")).otherwise(
        F.col("doc_id")
    )
    sets = lookup_join(
        sets.select("doc_id", *digest_cols, "n_shingles"),
        duplicates,
        digest_cols,
        "left",
    )
    return sets.select(
        "doc_id", "set_id", "n_shingles", min_doc_id.alias("representative")
    )


def _filter_by_rare_cells(shared: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Drop each set's most frequent cells and count its remaining `cells` per neighbourhood.

    Matching sets share more cells than either can drop, so both keep their rarest shared cell.
    """
    spare_cells = F.lit([rule.spare_cells(band) for band in range(1, 33)])[
        F.col("band") - 1
    ]
    frequency_window = Window.partitionBy("set_id", "band").orderBy(
        F.desc("frequency"), "cell"
    )
    return (
        shared.withColumn(
            "band", F.shiftright("cell", 32).bitwiseAND(_BANDS - 1).cast("int")
        )
        .withColumn("rank", F.dense_rank().over(frequency_window))
        .filter(F.col("rank") > spare_cells)
        .groupBy("set_id", "band", "first_set")
        .agg(F.count("*").alias("cells"))
        .select(
            F.xxhash64("band", "first_set").alias("neighbourhood"), "set_id", "cells"
        )
    )


def _required_chunk_count(condition: Column) -> Column:
    """Return an aggregate for the number of chunks needed by the members matching `condition`."""
    total_shingles = F.sum(F.when(condition, F.col("n_shingles")).otherwise(0))
    return F.ceil(
        F.greatest(
            F.count_if(condition) / CHUNK_DOCUMENTS, total_shingles / CHUNK_SHINGLES
        )
    )


def _build_comparison_tiles(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Pair chunks into tiles so each `loose` member is compared with its whole neighbourhood."""
    is_loose = F.col("loose")
    members = scratch.save(members.drop("chunks"))
    chunk_counts = members.groupBy("neighbourhood").agg(
        _required_chunk_count(is_loose).alias("loose_chunks"),
        _required_chunk_count(~is_loose).alias("other_chunks"),
    )
    chunk_counts = scratch.save(chunk_counts.filter(F.col("loose_chunks") > 0))
    loose_chunks = F.col("loose_chunks")
    total_chunks = F.col("loose_chunks") + F.col("other_chunks")
    chunk_id = F.when(is_loose, F.pmod(F.xxhash64("doc_id"), loose_chunks)).otherwise(
        loose_chunks + F.pmod(F.xxhash64("doc_id"), F.col("other_chunks"))
    )
    partner_ids = F.sequence(
        F.lit(0), F.when(is_loose, total_chunks).otherwise(loose_chunks) - 1
    )
    return (
        lookup_join(members, chunk_counts, ["neighbourhood"])
        .withColumn("partner", F.explode(partner_ids))
        .filter((F.col("partner") != chunk_id) | (total_chunks == 1))
        .withColumn(
            "tile",
            F.least(chunk_id, "partner") * total_chunks
            + F.greatest(chunk_id, "partner"),
        )
    )


class _Tile(NamedTuple):
    """The documents in a tile. Documents with the same root are known to be connected."""

    neighbourhood: int
    doc_ids: tuple[int, ...]
    roots: tuple[int, ...]
    is_hub: tuple[bool, ...]
    sets: tuple[np.ndarray, ...]


def _compare_per_tile(
    texts: DataFrame,
    tiles: DataFrame,
    rule: SimilarityRule,
    compare: Callable[[_Tile], Iterator[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Partition the texts by tile, apply `compare` to each tile and return the resulting rows."""
    columns = ["neighbourhood", "tile", "doc_id", "root", "is_hub"]

    def iter_shingled_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_text_batches(batches):
            sets = build_shingle_sets(batch["text"], rule.shingle_words)
            yield from zip(*(batch[name].to_pylist() for name in columns), sets)

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = []
        for (neighbourhood, _), rows in groupby(
            iter_shingled_rows(batches), key=itemgetter(0, 1)
        ):
            results.extend(compare(_Tile(neighbourhood, *list(zip(*rows))[2:])))
            if len(results) >= _ROWS_PER_BATCH:
                yield rows_to_record_batch(schema, results)
                results = []
        yield rows_to_record_batch(schema, results)

    tiles = tiles.select(columns)
    candidate_texts = lookup_join(
        texts, tiles.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    return (
        lookup_join(candidate_texts.distinct(), tiles, ["doc_id"])
        .repartition("neighbourhood", "tile")
        .sortWithinPartitions("neighbourhood", "tile", F.desc("is_hub"), "doc_id")
        .mapInArrow(compare_tiles, to_spark_schema(schema))
    )


class _SetComparator:
    """Compares the shingle sets in a tile by index."""

    def __init__(self, sets: tuple[np.ndarray, ...], rule: SimilarityRule) -> None:
        self._sets, self._rule = sets, rule
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._sketches = build_bit_sketches(sets, rule)

    def candidates(self, query_idx: int, indices: np.ndarray) -> np.ndarray:
        """Return the `indices` that pass the sketch filter, by ascending Hamming distance."""
        distances = hamming_distances(
            self._sketches[indices], self._sketches[query_idx]
        )
        is_candidate = distances <= self._rule.max_difference(
            self._sizes[indices] + self._sizes[query_idx]
        )
        return indices[is_candidate][distances[is_candidate].argsort()]

    def link(self, i: int, j: int) -> float | None:
        """Return the Jaccard similarity of two sets, or None if they do not match."""
        total_size = len(self._sets[i]) + len(self._sets[j])
        difference = symmetric_difference_size(self._sets[i], self._sets[j])
        if difference > self._rule.max_difference(total_size):
            return None
        return (total_size - difference) / (total_size + difference)


def _find_tile_components(tile: _Tile, rule: SimilarityRule) -> Iterator[tuple]:
    """Yield each document's minimum connected id and whether it is disconnected from the hub."""
    comparator = _SetComparator(tile.sets, rule)
    roots = np.array(tile.roots)
    for i in range(1, len(roots)):
        candidates = comparator.candidates(i, (roots[:i] != roots[i]).nonzero()[0])
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            if comparator.link(i, j):
                min_root, max_root = sorted([roots[i], roots[j]])
                roots[roots == max_root] = min_root
                candidates = candidates[roots[candidates] != min_root]
    hub_root = roots[0] if tile.is_hub[0] else None
    for doc_id, root in zip(tile.doc_ids, roots.tolist()):
        yield tile.neighbourhood, doc_id, root, bool(root != hub_root)


def _find_tile_pairs(tile: _Tile, rule: SimilarityRule) -> Iterator[tuple]:
    comparator = _SetComparator(tile.sets, rule)
    for i in range(1, len(tile.sets)):
        for j in comparator.candidates(i, np.arange(i)):
            ids = sorted({tile.doc_ids[i], tile.doc_ids[j]})
            if len(ids) == 2 and (similarity := comparator.link(i, j)):
                yield *ids, similarity


def _assign_component_ids(links: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return `doc_id` and `component_id` for each document in the (doc_id, root) edge list."""
    bidirectional_edges = F.array(
        F.struct(F.col("doc_id").alias("source"), F.col("root").alias("target")),
        F.struct(F.col("root").alias("source"), F.col("doc_id").alias("target")),
    )
    edges = scratch.save(
        links.distinct().select(F.inline(bidirectional_edges), F.lit(1).alias("weight"))
    )
    labels = connected_components(edges, scratch)
    component_ids = scratch.save(
        labels.groupBy("label").agg(F.min("node").alias("component_id"))
    )
    labelled = lookup_join(labels, component_ids, ["label"])
    return scratch.save(labelled.select(F.col("node").alias("doc_id"), "component_id"))
