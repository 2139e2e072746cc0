"""Near-duplicate clustering using an exact Jaccard self-join on word shingles.

1. Identical shingle sets are deduplicated, and each is represented by its smallest id.
2. Sets that share a signature are assigned to the same cell (a candidate group), keyed by their
   smallest id. Only signatures are shuffled here, and the many sets that share none are pruned.
3. Each cell is split into blocks of bounded size. Each pair of blocks forms a tile, in which
   ``skip_join`` finds the matches. A tile returns a spanning forest and counts instead of pairs.
4. The forests are merged into connected components.

When match counts are not needed, each skewed cell is first probed for its core, a large connected
group of sets. Tiles within the core are skipped because they cannot change the components, so a
large cluster of near-duplicates is only compared with the few sets outside it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from creditloom.llm.arrays import (
    HashTable,
    as_binary,
    mix,
    lengths_to_offsets,
    find_run_offsets,
)
from creditloom.llm.components import connected_components
from creditloom.llm.gathering import FrequencyTable
from creditloom.llm.shingles import ShingleSets, compute_signatures
from creditloom.llm.skip_join import InvertedIndex, SkipJoin
from creditloom.llm.texts import (
    CachedBroadcast,
    TextBatch,
    map_texts,
    iter_slices,
    iter_text_batches,
)
from creditloom.operators.keys import LookupTable
from creditloom.runtime import materialize, union_all

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8

# These limits control how work is distributed. They do not affect the result.
MAX_COMMON_SHINGLES = 250_000
MAX_HOT_SIGNATURES = 100_000
SIGNATURES_PER_BUCKET = 500_000
BLOCK_SETS, BLOCK_SHINGLES = 1_500, 600_000
SKEWED_CELL_BLOCKS = 5

_MIN_REPEATS = 4
_SLICES_PER_COUNT = 48
_SIGNATURE_SLICE_BYTES = 1 << 23
_TILE_KEYS = ("cell", "low", "high")
_MATCH_SCHEMA = "digest binary, doc_id long, root long, links long"


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every input row.

    Two rows match if the Jaccard similarity of their shingle sets is at least ``similarity``,
    evaluated with integer arithmetic. ``n_links`` is the number of matching rows, including exact
    duplicates and repeated rows. ``component_id`` is the smallest id in the connected component.

    Null texts and texts without words have no shingles and never match. Rows with a null id never
    match either, and get a null component. Different texts that share an id may have their
    components merged. Empty input returns an empty result. Shingles are compared by 64-bit hash.
    """
    digests_df, clusters = _join(docs, shingle_words, similarity, count_links=True)
    unmatched_df = clusters.remove(digests_df).selectExpr(
        "*", "doc_id AS component_id", "0L AS n_links"
    )
    return union_all(clusters.attach(digests_df), unmatched_df).drop("digest")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, as defined by ``cluster_near_duplicates``.

    All columns are preserved. Unmatched rows, such as those with empty texts or null ids, are
    always kept.
    """
    digests_df, clusters = _join(docs, shingle_words, similarity, count_links=False)
    id_aggs = expr("bool_or(doc_id = component_id) AS stays"), expr(
        "count(1) AS n_rows"
    )
    id_stats_df = clusters.attach(digests_df).groupBy("doc_id").agg(*id_aggs)
    duplicate_ids = LookupTable(
        id_stats_df.where("n_rows > 1 OR NOT stays"), ["doc_id"]
    )
    retained_ids = LookupTable(duplicate_ids.frame.where("stays"), ["doc_id"])
    if retained_ids.size == 0:
        return duplicate_ids.remove(docs)
    return union_all(
        duplicate_ids.remove(docs),
        retained_ids.keep(docs).dropDuplicates(["doc_id", "text"]),
    )


def _join(
    docs: DataFrame, width: int, similarity: float, count_links: bool
) -> tuple[DataFrame, LookupTable]:
    """Return each row's shingle count and ``digest``, and a cluster lookup for matched digests."""
    if not 0 < similarity <= 1 or width < 1:
        raise ValueError(
            "similarity must lie in (0, 1] and shingle_words must be at least 1"
        )
    docs, threshold = docs.select("doc_id", "text"), Fraction(
        similarity
    ).limit_denominator(10_000)
    signatures_df = materialize(_add_signatures(docs, width, threshold))
    digests_df = signatures_df.drop("signatures")
    eligible_df = signatures_df.dropna(subset="digest")
    set_aggs = (F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    sets_df = materialize(eligible_df.groupBy("digest", "n_shingles").agg(*set_aggs))

    duplicates = LookupTable(
        sets_df.where("copies > 1").selectExpr("digest", "doc_id AS first"), ["digest"]
    )
    canonical_df = (
        duplicates.attach(eligible_df)
        .where("doc_id = first")
        .dropDuplicates(["digest"])
    )
    distinct_df = union_all(duplicates.remove(eligible_df), canonical_df).select(
        "doc_id", "signatures"
    )
    total_shingles = sets_df.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = math.ceil(
        (total_shingles * (1 / threshold - 1) + sets_df.count()) / SIGNATURES_PER_BUCKET
    )
    cells_df = _assign_cells(
        distinct_df, max(n_buckets, docs.sparkSession.sparkContext.defaultParallelism)
    )

    def find_matches(places: DataFrame) -> DataFrame:
        tiles_df = _tiles(docs, places, width)
        return materialize(
            tiles_df.mapInArrow(
                partial(_join_tiles, threshold=threshold), _MATCH_SCHEMA
            )
        )

    members_df = materialize(sets_df.join(cells_df, "doc_id")).withColumn(
        "in_core", lit(False)
    )
    block_counts = _count_blocks(members_df)
    match_dfs = []
    is_skewed = col("n_blocks") >= SKEWED_CELL_BLOCKS
    if not count_links and block_counts.frame.where(is_skewed).count():
        skewed_df = block_counts.attach(members_df).where(is_skewed)
        match_dfs.append(find_matches(_assign_probe_blocks(skewed_df)))
        members_df = _flag_core_members(members_df, skewed_df, match_dfs[0])
        block_counts = _count_blocks(members_df)
    match_dfs.append(
        find_matches(_assign_pairing_blocks(block_counts.attach(members_df)))
    )
    labels_df = _label_components(sets_df, union_all(*match_dfs))
    return digests_df, LookupTable(
        labels_df if count_links else labels_df.drop("n_links"), ["digest"]
    )


def _add_signatures(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute each row's shingle count, signatures and digest (null if the row cannot match)."""

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = (
            ShingleSets.of_shingles(texts, width).values
            for texts in iter_text_batches(batches)
        )
        for group in batched(hashes, _SLICES_PER_COUNT):
            sorted_hashes = np.concatenate(group).view(np.int64)
            sorted_hashes.sort()
            run_starts, counts = _find_repeated_runs(sorted_hashes)
            yield pa.record_batch({"key": sorted_hashes[run_starts], "count": counts})

    partial_counts_df = docs.select("text").mapInArrow(
        count_shingles, "key long, count long"
    )
    frequencies = FrequencyTable(
        partial_counts_df.groupBy("key").agg(F.sum("count").alias("count"))
    )
    keys = frequencies.most_frequent(MAX_COMMON_SHINGLES)["key"].to_numpy()
    common_shingles = CachedBroadcast(
        docs.sparkSession, HashTable(keys, np.ones(len(keys), np.uint8))
    )

    def compute_signature_columns(texts: TextBatch) -> list:
        sets = ShingleSets.of_shingles(texts, width)
        return [
            sets.sizes,
            sets.digests(),
            compute_signatures(sets, threshold, common_shingles.value).to_arrow(),
        ]

    signatures_df = map_texts(
        docs,
        compute_signature_columns,
        "n_shingles long, digest binary, signatures binary",
    )
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    return signatures_df.withColumn("digest", when(is_eligible, col("digest")))


def _find_repeated_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of at least ``_MIN_REPEATS`` equal values."""
    lag = _MIN_REPEATS - 1
    repeat_indices = np.flatnonzero(sorted_values[lag:] == sorted_values[:-lag])
    run_offsets = find_run_offsets(sorted_values[repeat_indices])
    return repeat_indices[run_offsets[:-1]], np.diff(run_offsets) + lag


def _iter_signature_entries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of signatures and document ids in chunks of bounded size."""
    for batch in batches:
        for row_slice in iter_slices(batch["signatures"], _SIGNATURE_SLICE_BYTES):
            signatures = ShingleSets.from_arrow(batch["signatures"][row_slice])
            ids = batch["doc_id"][row_slice].to_numpy().astype(np.int64)
            yield signatures.values.view(np.int64), np.repeat(ids, signatures.sizes)


def _find_hot_signatures(signatures_df: DataFrame) -> tuple[HashTable, np.ndarray]:
    """Return a 1-based index of the most frequent signatures and the cell assigned to each."""

    def count_signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids in _iter_signature_entries(batches):
            order = keys.argsort()
            run_starts, counts = _find_repeated_runs(keys[order])
            cells = np.array(
                [
                    ids[order[start : start + n]].min()
                    for start, n in zip(run_starts, counts)
                ],
                "i8",
            )
            yield pa.record_batch(
                {"key": keys[order[run_starts]], "count": counts, "cell": cells}
            )

    partial_counts_df = signatures_df.mapInArrow(
        count_signatures, "key long, count long, cell long"
    )
    totals_df = partial_counts_df.groupBy("key").agg(
        F.sum("count").alias("count"), F.min("cell").alias("cell")
    )
    hot_signatures = FrequencyTable(totals_df).most_frequent(MAX_HOT_SIGNATURES)
    indices = np.arange(1, len(hot_signatures) + 1, dtype=np.int32)
    return HashTable(hot_signatures["key"].to_numpy(), indices), np.append(
        0, hot_signatures["cell"].to_numpy()
    )


def _assign_cells(signatures_df: DataFrame, n_buckets: int) -> DataFrame:
    """Return distinct ``doc_id`` and ``cell`` rows, where sets sharing a signature share a cell.

    Signatures are shuffled in packed buckets. Hot signatures have precomputed cells, so their
    entries can be salted across all buckets to avoid skew.
    """
    hot_signatures = CachedBroadcast(
        signatures_df.sparkSession, _find_hot_signatures(signatures_df)
    )

    def bucket_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, ids in _iter_signature_entries(batches):
            salted_keys = np.where(
                hot_signatures.value[0].get(keys) > 0, ids, keys
            ).view(np.uint64)
            buckets = (mix(salted_keys) % n_buckets).astype(
                np.min_scalar_type(n_buckets)
            )
            order = buckets.argsort(kind="stable")
            run_offsets = find_run_offsets(buckets[order])
            packed = [
                as_binary(values[order], run_offsets).cast(pa.binary())
                for values in (keys, ids)
            ]
            bucket_ids = buckets[order[run_offsets[:-1]]].astype(np.int64)
            yield pa.record_batch([bucket_ids, *packed], ["bucket", "keys", "ids"])

    def assign_bucket_cells(bucket: pa.Table) -> pa.Table:
        keys, ids = (
            ShingleSets.from_arrow(bucket[name].combine_chunks()).values.view(np.int64)
            for name in ("keys", "ids")
        )
        order = keys.argsort()
        keys, ids = keys[order], ids[order]
        run_offsets = find_run_offsets(keys)
        hot_indices = hot_signatures.value[0].get(keys)
        run_lengths = np.diff(run_offsets)
        min_ids = np.repeat(np.minimum.reduceat(ids, run_offsets[:-1]), run_lengths)
        cells = np.where(hot_indices > 0, hot_signatures.value[1][hot_indices], min_ids)
        is_shared = np.repeat(run_lengths > 1, run_lengths) | (hot_indices > 0)
        members = pa.table({"doc_id": ids[is_shared], "cell": cells[is_shared]})
        return members.group_by(members.column_names, use_threads=False).aggregate([])

    buckets = signatures_df.mapInArrow(
        bucket_signatures, "bucket long, keys binary, ids binary"
    ).groupBy("bucket")
    return buckets.applyInArrow(
        assign_bucket_cells, "doc_id long, cell long"
    ).distinct()


def _count_blocks(members_df: DataFrame) -> LookupTable:
    """Count each cell's non-core blocks (``n_blocks``) and core blocks (``n_core_blocks``)."""

    def count_blocks_where(condition: Column) -> Column:
        n_sets = count_if(condition)
        n_shingles = F.sum(when(condition, col("n_shingles")))
        return least(
            ceil(greatest(n_sets / BLOCK_SETS, n_shingles / BLOCK_SHINGLES)), n_sets
        )

    in_core = col("in_core")
    counts = count_blocks_where(~in_core).alias("n_blocks"), count_blocks_where(
        in_core
    ).alias("n_core_blocks")
    return LookupTable(members_df.groupBy("cell").agg(*counts), ["cell"])


def _assign_pairing_blocks(members_df: DataFrame) -> DataFrame:
    """Assign each member a ``block`` and pair all blocks in a cell, except core with core."""
    return members_df.where("n_blocks > 0").selectExpr(
        "*",
        "if(in_core, n_blocks, 0)"
        " + pmod(xxhash64(digest), if(in_core, n_core_blocks, n_blocks)) AS block",
        "0L AS first_partner",
        "n_blocks + if(in_core, 0, n_core_blocks) - 1 AS last_partner",
    )


def _assign_probe_blocks(members_df: DataFrame) -> DataFrame:
    """Hash-partition each cell twice into blocks that are only joined with themselves.

    Matches from one partitioning connect the blocks of the other.
    """
    blocks_expr = "transform(array(0, 1), n -> n * n_blocks + pmod(xxhash64(digest, n), n_blocks))"
    exploded_df = members_df.selectExpr("*", f"explode({blocks_expr}) AS block")
    return exploded_df.selectExpr(
        "*", "block AS first_partner", "block AS last_partner"
    )


def _flag_core_members(
    members_df: DataFrame, skewed_df: DataFrame, probe_matches_df: DataFrame
) -> DataFrame:
    """Set ``in_core`` for members of the largest component found by probing each skewed cell."""
    components_df = connected_components(
        probe_matches_df.select("doc_id", "root")
    ).toDF("doc_id", "component")
    labelled_df = skewed_df.join(components_df, "doc_id", "left").selectExpr(
        "cell", "digest", "coalesce(component, doc_id) AS component"
    )
    sizes_df = labelled_df.groupBy("cell", "component").count()
    largest_component = F.max(struct("count", "component"))["component"].alias(
        "component"
    )
    core_df = LookupTable(
        sizes_df.groupBy("cell").agg(largest_component), ["cell", "component"]
    ).keep(labelled_df)
    joined_df = members_df.join(core_df, ["cell", "digest"], "left")
    return materialize(
        joined_df.withColumn("in_core", isnotnull("component")).drop("component")
    )


def _tiles(docs: DataFrame, places: DataFrame, width: int) -> DataFrame:
    """Replicate each assigned set and its shingles per tile, partitioned and sorted by tile."""
    assignments_df = places.groupBy("doc_id", "digest").agg(
        F.max("copies").alias("copies"),
        collect_list(struct("cell", "block", "first_partner", "last_partner")).alias(
            "places"
        ),
    )

    def compute_shingles(texts: TextBatch) -> list[pa.Array]:
        sets = ShingleSets.of_shingles(texts, width)
        return [sets.digests(), sets.to_arrow()]

    texts_df = LookupTable.of_keys(places, ["doc_id"]).keep(docs)
    shingles_df = map_texts(
        texts_df, compute_shingles, "digest binary, shingles binary"
    )
    return (
        shingles_df.dropDuplicates(["doc_id", "digest"])
        .join(assignments_df.hint("merge"), ["doc_id", "digest"])
        .selectExpr("*", "places.cell AS cells", "inline(places)")
        .selectExpr("*", "explode(sequence(first_partner, last_partner)) AS other")
        .selectExpr(
            "doc_id",
            "digest",
            "copies",
            "shingles",
            "block",
            "cell",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            "filter(cells, earlier -> earlier < cell) AS earlier_cells",
        )
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "doc_id")
    )


def _join_tiles(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["shingles"])
    )
    tiles = groupby(
        (row for chunk in chunks for row in chunk.to_pylist()), itemgetter(*_TILE_KEYS)
    )
    matches = (row for _, tile in tiles for row in _join_tile(list(tile), threshold))
    for rows in batched(matches, 10_000):
        yield pa.RecordBatch.from_pylist(list(rows))


def _join_tile(tile: list[dict], threshold: Fraction) -> Iterator[dict]:
    """Yield each matched set's smallest connected id and its match count for this tile.

    To avoid double counting, a match is only counted in the lowest cell containing both sets, in
    the tile for their two blocks.
    """
    earlier_cells = [row["earlier_cells"] for row in tile]
    if len(tile) < 2 or set(earlier_cells[0]).intersection(*earlier_cells):
        return
    flat_cells = np.array([cell for cells in earlier_cells for cell in cells], np.int64)
    cell_index = InvertedIndex(
        ShingleSets(
            flat_cells,
            lengths_to_offsets(np.array([len(cells) for cells in earlier_cells])),
        )
    )
    copies, blocks = (
        np.array([row[name] for row in tile]) for name in ("copies", "block")
    )
    is_diagonal = tile[0]["low"] == tile[0]["high"]
    sets = ShingleSets.from_arrow(
        pa.array([row.pop("shingles") for row in tile], pa.large_binary())
    )
    for root, member, neighbours in SkipJoin(sets, threshold).answers():
        should_count = cell_index.overlaps(cell_index[member])[neighbours] == 0
        should_count &= is_diagonal | (blocks[neighbours] != blocks[member])
        yield {
            "digest": tile[member]["digest"],
            "doc_id": tile[member]["doc_id"],
            "root": tile[root]["doc_id"],
            "links": int(copies[neighbours[should_count]].sum()),
        }


def _label_components(sets_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Return ``component_id`` and ``n_links`` for each ``digest`` with an exact or near duplicate."""
    components_df = connected_components(matches_df.select("doc_id", "root")).toDF(
        "doc_id", "component"
    )
    match_counts_df = matches_df.groupBy("digest").agg(F.sum("links").alias("links"))
    return (
        sets_df.join(match_counts_df, "digest", "left")
        .where("copies > 1 OR links IS NOT NULL")
        .withColumn("n_links", col("copies") - 1 + zeroifnull("links"))
        .join(components_df, "doc_id", "left")
        .selectExpr("digest", "coalesce(component, doc_id) AS component_id", "n_links")
    )
