"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints.

Fingerprints are split into blocks. Two that differ in ``d`` bits differ in at most ``d`` blocks, so
joining on every combination of all but ``d`` blocks finds every near-duplicate pair (Manku, Jain
and Das Sarma, "Detecting near-duplicates for web crawling", 2007).

Text is never truncated. Null, empty and blank texts have fingerprint zero and are matched like any
other. Rows are keyed by id and text, so ids may be null or duplicated. Other columns do not affect
matching, regardless of their names. Empty input gives empty output.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.graph.components import connected_components
from linernotes.graph.core import Graph
from linernotes.llm.batches import (
    lengths_to_offsets,
    split_words,
    to_utf8_buffer,
    iter_text_slices,
    configure_arrow_batch_size,
)
from linernotes.llm.rows import ROW_KEY, nest_columns, row_key
from linernotes.operators.skew import Lookup, join_lookup, build_hot_key_finders
from linernotes.sources.scratch import release_staged, stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Number of blocks in the join key. At a distance of two this gives at least 38 bits, enough to
# keep collisions low across a hundred billion unrelated fingerprints.
KEY_BLOCKS = 3
# Buckets with more fingerprints than this are split again on the bits that vary within them.
BUCKET_SIZE = 1024

_BUCKET_COLUMNS = ["mask", "bits"]


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column, as a long.

    Text is ASCII-lowercased and split on ASCII whitespace. Each shingle of ``shingle_words`` words
    (or all words, if there are fewer) is joined with spaces and hashed with XXH64. A fingerprint
    bit is set if it is set in more than half of those hashes.
    """

    @F.arrow_udf("long")
    def compute_simhash(texts: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(texts), np.int64)
        for rows in iter_text_slices(texts):
            hashes, text_indices = _hash_shingles(texts[rows], shingle_words)
            fingerprints[rows] = _majority_bits(
                hashes, text_indices, rows.stop - rows.start
            )
        return pa.array(fingerprints)

    configure_arrow_batch_size(SparkSession.active())
    return compute_simhash(text)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each row in ``docs``.

    Fingerprints within a Hamming distance of ``max_distance`` are linked. ``component_id`` is the
    smallest id in the connected component, and is null only if all of its ids are null.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, id_column, text_column)
    return join_lookup(
        fingerprints,
        _select_representatives(fingerprints, max_distance),
        ["fingerprint"],
    ).select(
        F.col("id").alias(id_column),
        "fingerprint",
        F.coalesce("leader.id", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each component, preserving all columns.

    Null ids sort last, and ties are broken by text hash. Among rows with the same id and text, an
    arbitrary one is kept.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, id_column, text_column)
    duplicate_keys = Lookup(
        join_lookup(
            fingerprints,
            _select_representatives(fingerprints, max_distance),
            ["fingerprint"],
            "inner",
        )
        .groupBy(*ROW_KEY)
        .agg(
            F.bool_or(_dedup_sort_key() == F.col("leader")).alias("leads"),
            F.count("*").alias("rows"),
        )
        .filter("NOT leads OR rows > 1")
        .drop("rows"),
        ROW_KEY,
    )
    (hot_key_finder,) = build_hot_key_finders(fingerprints, ROW_KEY)
    flagged = duplicate_keys.attach_to(
        nest_columns(docs, *row_key(id_column, text_column)), hot=hot_key_finder
    )
    release_staged(fingerprints)
    deduplicated = flagged.filter("leads IS NULL")
    if not duplicate_keys.df.filter("leads").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.filter("leads").dropDuplicates(ROW_KEY)
        )
    return deduplicated.select("row.*")


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning each near-duplicate component of distinct fingerprints.

    Fingerprints are bucketed by their ``bits`` under a block ``mask``. Oversized buckets are split
    repeatedly before pairwise comparison, without losing any matches. Each bucket emits a spanning
    forest of its pairs within ``max_distance``, so it produces fewer edges than it has members.
    """

    @F.arrow_udf("array<long>")
    def compute_masks(varying_bits: pa.Array) -> pa.Array:
        masks = [_block_masks(bits, max_distance) for bits in varying_bits.to_pylist()]
        return pa.array(masks, pa.list_(pa.int64()))

    def assign_buckets(df: DataFrame) -> DataFrame:
        exploded = df.select("fingerprint", F.explode("masks").alias("mask"))
        return exploded.withColumn("bits", F.expr("fingerprint & mask"))

    # Buckets below this size may have too few varying bits to split.
    bucket_size = max(bucket_size, 2 ** (max_distance + KEY_BLOCKS))
    initial_masks = F.lit(_block_masks(-1, max_distance)).cast("array<long>")
    bucketed = assign_buckets(fingerprints.withColumn("masks", initial_masks))
    completed_dfs = []
    while True:
        oversized_buckets = Lookup(
            bucketed.groupBy(*_BUCKET_COLUMNS)
            .agg(
                F.count("*").alias("size"),
                F.expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias("varying"),
            )
            .filter(F.col("size") > bucket_size)
            .select(*_BUCKET_COLUMNS, compute_masks("varying").alias("masks")),
            _BUCKET_COLUMNS,
        )
        completed_dfs.append(oversized_buckets.attach_to(bucketed, "anti"))
        if oversized_buckets.df.isEmpty():
            break
        bucketed = stage(
            assign_buckets(oversized_buckets.attach_to(bucketed, "inner")).distinct()
        )
    return (
        reduce(DataFrame.unionByName, completed_dfs)
        .groupBy(*_BUCKET_COLUMNS)
        .agg(F.collect_set("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select(F.sort_array("members").alias("members"))
        .mapInArrow(
            partial(_find_spanning_edges, max_distance=max_distance), "a long, b long"
        )
    )


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    fingerprint = simhash(text_column, shingle_words).alias("fingerprint")
    return stage(
        docs.select(
            F.col(id_column).alias("id"), *row_key(id_column, text_column), fingerprint
        )
    )


def _dedup_sort_key() -> Column:
    return F.struct(F.isnull("id").alias("unnamed"), "id", "text_hash")


def _select_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each duplicated or linked fingerprint to the smallest sort key in its component."""
    fingerprint_groups = stage(
        fingerprints.groupBy("fingerprint").agg(
            F.min(_dedup_sort_key()).alias("first"), F.count("*").alias("copies")
        )
    )
    graph = Graph.from_edges(
        link_fingerprints(fingerprint_groups, max_distance).selectExpr("*", "1L weight")
    )
    nodes = (
        join_lookup(
            fingerprint_groups.withColumnRenamed("fingerprint", "node"),
            graph.nodes(),
            ["node"],
        )
        .filter("copies > 1 OR degree > 0")
        .select("node", "first")
    )
    components = connected_components(graph, nodes)
    release_staged(fingerprint_groups, graph.links)
    representatives = components.groupBy("group_id").agg(F.min("first").alias("leader"))
    return join_lookup(components, representatives, ["group_id"]).selectExpr(
        "node AS fingerprint", "leader"
    )


def _block_masks(varying_bits: int, max_distance: int) -> list[int]:
    """Build masks so near duplicates differing only in ``varying_bits`` always share a bucket."""
    bits = np.int64(1) << np.arange(64)
    blocks = np.array_split(bits[bits & varying_bits != 0], max_distance + KEY_BLOCKS)
    block_combinations = combinations(
        (int(block.sum()) for block in blocks), max_distance
    )
    return [~sum(excluded_blocks) for excluded_blocks in block_combinations]


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each shingle and the index of its source text."""
    words, text_indices = split_words(pc.ascii_lower(texts))
    data, byte_offsets = to_utf8_buffer(pc.binary_replace_slice(words, 0, 0, " "))
    text_offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    positions = np.arange(len(words))
    text_ends = text_offsets[text_indices + 1]
    starts = positions[
        (positions + shingle_words <= text_ends)
        | (positions == text_offsets[text_indices])
    ]
    ends = np.minimum(starts + shingle_words, text_ends[starts])
    spans = map(slice, (byte_offsets[starts] + 1).tolist(), byte_offsets[ends].tolist())
    hashes = map(
        xxhash.xxh64_intdigest, map(data.__getitem__, spans), repeat(HASH_SEED)
    )
    return np.fromiter(hashes, "<u8", len(starts)), text_indices[starts]


def _majority_bits(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return the bits set in over half of each text's hashes, counted one byte at a time."""
    votes = 2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) - 1
    result = np.empty((num_texts, 8), np.uint8)
    bin_offsets = text_indices * 256
    for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histograms = np.bincount(
            bin_offsets + values, minlength=num_texts * 256
        ).reshape(num_texts, 256)
        result[:, byte_index] = np.packbits(histograms @ votes > 0, axis=1)[:, 0]
    return result.view("<i8")[:, 0]


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs in each bucket and link each member to its union-find root."""
    for batch in batches:
        fingerprints = batch["members"].flatten().to_numpy()
        bucket_sizes = pc.list_value_length(batch["members"]).to_numpy()
        bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
        parents = np.arange(len(fingerprints))
        left = parents.copy()
        for offset in range(1, bucket_sizes.max(initial=0)):
            left = left[left + offset < bucket_ends[left]]
            distances = np.bitwise_count(
                (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
            )
            matches = left[distances <= max_distance]
            _union_sets(parents, matches, matches + offset)
        roots = fingerprints[_find_roots(parents, np.arange(len(fingerprints)))]
        yield pa.record_batch({"a": roots, "b": fingerprints}).filter(
            roots != fingerprints
        )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parents[nodes] != parents[parents[nodes]]).any():
        parents[nodes] = parents[parents[nodes]]
    return parents[nodes]


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
