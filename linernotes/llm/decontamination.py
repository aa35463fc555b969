"""Detect benchmark contamination in documents using only built-in DataFrame functions.

An item-length window slides over each document one word at a time. Windows and items get a
SimHash fingerprint of their weighted shingles. A multi-index of fingerprint blocks yields every
item within a Hamming radius of a window (Norouzi, Punjani and Fleet, "Fast search in Hamming space
with multi-index hashing", 2012). Candidates are verified by exact weighted Jaccard similarity.

Adjacent windows of the same size form a span, identified by the ``stretch`` column. Fingerprints
and similarities are running sums over a span, so the cost per window is independent of item
length. Spans shared by multiple documents are deduplicated and processed once.

Words are case-insensitive runs of letters and digits. A text shorter than a shingle is treated as
one shingle, so such an item only matches documents with exactly the same words. Null texts and
texts without words never match, and texts are never truncated. Documents are keyed by id and text,
so ids may be null or duplicated. Items with the same words are deduplicated, keeping the smallest
id. Other columns are ignored, regardless of their names.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linernotes.llm.bloom import bloom_join
from linernotes.llm.rows import ROW_KEY, nest_columns, let, row_key
from linernotes.operators.skew import Lookup, join_lookup
from linernotes.sources.scratch import release_staged, stage

# Weight per occurrence of a shingle found in at most one item. Shingles shared by ``n`` items,
# such as a common instruction, are downweighted by a factor of ``1 + ln(n)``.
FULL_WEIGHT = 100


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching windows to benchmark items.

    At a similarity of 0.8, fingerprints differ in 10 bits on average, and in more than 17 in about
    1 in 200 cases. Within the radius, some block differs in at most ``radius // blocks`` bits.

    ``skip_hopeless`` prunes windows that provably cannot reach ``min_similarity``. Disabling it
    gives the same matches, but fingerprints every window of every size.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 17
    blocks: int = 6
    skip_hopeless: bool = True

    def __post_init__(self):
        if (
            not 0 < self.min_similarity <= 1
            or not 3 <= self.blocks <= 64
            or self.radius < 0
        ):
            raise ValueError(f"unusable settings: {self}")


class _BenchmarkIndex(NamedTuple):
    """Precomputed benchmark tables used for matching.

    ``weights`` holds each ``shingle``'s ``weight``; ``contents`` its count (``copies``) per
    ``item``. ``sketches`` holds each item's ``item_id``, ``size``, ``total`` and ``fingerprint``.
    """

    weights: Lookup
    contents: Lookup
    sketches: DataFrame


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find the best matching window per document and ``benchmark`` item (item_id, text).

    Returns the document id, ``item_id``, zero-based ``start_word``, Hamming ``distance`` and
    ``similarity``. Ties are broken by earliest window. If either input is empty, the result
    is empty.
    """
    matches = _match_passages(docs, benchmark, config, id_column, text_column)
    return matches.drop(*ROW_KEY).withColumnRenamed("id", id_column)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, preserving duplicates and all columns."""
    contaminated_keys = _match_passages(
        docs, benchmark, config, id_column, text_column
    ).select(*ROW_KEY)
    keyed_docs = nest_columns(docs, *row_key(id_column, text_column))
    return join_lookup(keyed_docs, contaminated_keys, ROW_KEY, "anti").select("row.*")


def _match_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig,
    id_column: str,
    text_column: str,
) -> DataFrame:
    texts = docs.select(
        *row_key(id_column, text_column),
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
    )
    index = _build_benchmark_index(benchmark, config)
    doc_spans = stage(_extract_spans(texts, index, config))
    unique_spans = doc_spans.select("stretch", "size", "shingles").dropDuplicates(
        ["stretch"]
    )
    windows = _sketch_windows(unique_spans, index.weights)
    item_fingerprints = index.sketches.select("item", "size", "fingerprint")
    candidates = stage(join_on_hamming_distance(windows, item_fingerprints, config))
    verified = _score_candidates(candidates, unique_spans, index).filter(
        F.col("similarity") >= config.min_similarity
    )
    span_matches = Lookup(_select_best_windows(verified, "stretch"), ["stretch"])
    release_staged(candidates, index.sketches)
    doc_matches = span_matches.attach_to(doc_spans, "inner").withColumn(
        "start", F.expr("first + start")
    )
    best_matches = _select_best_windows(doc_matches, *ROW_KEY, "id")
    return best_matches.drop("item").withColumnRenamed("start", "start_word")


def _select_best_windows(windows: DataFrame, *group_keys: str) -> DataFrame:
    """Select the most similar window per group and item, breaking ties by earliest start."""
    best = F.min(F.struct(-F.col("similarity"), "start", "distance", "similarity"))
    return (
        windows.groupBy(*group_keys, "item", "item_id")
        .agg(best.alias("best"))
        .select(
            *group_keys,
            "item",
            "item_id",
            "best.start",
            "best.distance",
            "best.similarity",
        )
    )


def join_on_hamming_distance(
    windows: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join windows to items of equal ``size`` within the Hamming radius, without duplicate pairs.

    Each ``fingerprint`` block of an item is indexed under all values within ``radius // blocks``
    bits, so a window needs one lookup per block. Adds the other ``items`` columns and ``distance``.
    """
    bounds = [64 * block // config.blocks for block in range(config.blocks + 1)]
    bit_fields = [(low, high - low) for low, high in zip(bounds, bounds[1:])]
    block_radius = config.radius // config.blocks

    def split_blocks(bits: Column) -> Column:
        return F.array(
            *(
                F.shiftright(bits, offset).bitwiseAND(2**width - 1)
                for offset, width in bit_fields
            )
        )

    def explode_blocks(df: DataFrame) -> DataFrame:
        return df.select(
            "*",
            F.posexplode(split_blocks(F.col("fingerprint"))).alias("block", "value"),
        )

    masks_sql = ", ".join(
        f"array({', '.join(map(str, _bit_flip_masks(width, block_radius)))})"
        for _, width in bit_fields
    )
    block_index = (
        explode_blocks(items)
        .withColumn("flip", F.explode(F.expr(f"array({masks_sql})[block]")))
        .withColumn("value", F.expr("value ^ flip"))
        .withColumnRenamed("fingerprint", "item_fingerprint")
        .drop("flip")
    )
    diff_bits = F.expr("fingerprint ^ item_fingerprint")
    block_matches = F.transform(
        split_blocks(diff_bits), lambda bits: F.bit_count(bits) <= block_radius
    )
    return (
        join_lookup(
            explode_blocks(windows), block_index, ["size", "block", "value"], "inner"
        )
        .withColumn("distance", F.bit_count(diff_bits))
        .filter(F.col("distance") <= config.radius)
        .filter(F.array_position(block_matches, True) == F.col("block") + 1)
        .drop("block", "value", "item_fingerprint")
    )


def _bit_flip_masks(width: int, max_flips: int) -> list[int]:
    """Return all ``width``-bit masks with at most ``max_flips`` bits set."""
    bits = [1 << bit for bit in range(width)]
    return [
        sum(subset)
        for count in range(max_flips + 1)
        for subset in combinations(bits, count)
    ]


def _normalized_words() -> Column:
    """Extract uppercased words from ``text``. Unlike lowercasing, this equates sharp s and SS."""
    # Listing A-Z first avoids a Unicode category lookup for most letters.
    return F.regexp_extract_all(F.upper("text"), F.lit(r"[A-Z\p{L}\p{M}\p{N}]+"), 0)


def _ngrams(words: Column, n: int) -> Column:
    """Return word n-grams as structs. Fewer than ``n`` words produce one null-padded n-gram."""
    count = F.greatest(F.size(words) - n + 1, F.lit(1))
    return F.arrays_zip(*(F.slice(words, offset + 1, count) for offset in range(n)))


def _shingle_hashes(shingle_words: int) -> Column:
    """Return the shingle hashes of ``text`` in order, or null if it has no words."""

    def hash_ngrams(words: Column) -> Column:
        hashes = F.transform(
            _ngrams(words, shingle_words), lambda ngram: F.xxhash64(ngram)
        )
        return F.when(F.size(words) > 0, hashes)

    return let(_normalized_words(), hash_ngrams)


def _build_benchmark_index(
    benchmark: DataFrame, config: MatchConfig
) -> _BenchmarkIndex:
    """Compute the benchmark's shingle weights and sketch each item as a single-window span."""
    items = stage(
        benchmark.groupBy(_shingle_hashes(config.shingle_words).alias("shingles"))
        .agg(F.min("item_id").alias("item_id"))
        .selectExpr(
            "item_id", "xxhash64(shingles) item", "size(shingles) size", "shingles"
        )
    )
    shingle_counts = (
        items.selectExpr("item", "explode(shingles) AS shingle")
        .groupBy("item", "shingle")
        .agg(F.count("*").cast("int").alias("copies"))
    )
    weight = F.ceil(FULL_WEIGHT / (1 + F.ln(F.count("*"))))
    weights = Lookup(
        shingle_counts.groupBy("shingle").agg(weight.alias("weight")), ["shingle"]
    )
    sketches = _sketch_windows(items.withColumn("stretch", F.col("item")), weights)
    index = _BenchmarkIndex(
        weights,
        Lookup(weights.attach_to(shingle_counts), ["item", "shingle"]),
        stage(sketches.select("item", "item_id", "size", "total", "fingerprint")),
    )
    release_staged(items)
    return index


def _sketch_windows(spans: DataFrame, weights: Lookup) -> DataFrame:
    """Compute the ``start`` offset, ``total`` weight and ``fingerprint`` of each window in a span.

    A shingle's weighted vote on each SimHash bit is added when it enters the window and subtracted
    when it leaves. A span with fewer ``shingles`` than its ``size`` is a single window.
    """
    passthrough_cols = spans.drop("shingles").columns
    occurrences = spans.select(
        *passthrough_cols,
        F.size("shingles").alias("length"),
        F.posexplode("shingles").alias("at", "shingle"),
    )
    window_spec = Window.partitionBy("stretch").orderBy("start")
    votes = (
        F.expr(f"sum(change * (2 * getbit(shingle, {bit}) - 1))") for bit in range(64)
    )
    bits = (
        F.shiftleft((vote.over(window_spec) > 0).cast("long"), n)
        for n, vote in enumerate(votes)
    )
    return (
        weights.attach_to(occurrences)
        .fillna(FULL_WEIGHT, "weight")
        .select("*", _explode_weight_deltas(F.expr("at - size + 1")))
        .filter("start = 0 OR start + size <= length")
        .select(
            *passthrough_cols,
            "start",
            F.sum("change").over(window_spec).alias("total"),
            reduce(lambda acc, bit: acc.bitwiseOR(bit), bits).alias("fingerprint"),
            F.expr("change > 0 AND at + 1 >= least(size, length)").alias(
                "completes_window"
            ),
        )
        .filter("completes_window")
        .drop("completes_window")
    )


def _score_candidates(
    candidates: DataFrame, spans: DataFrame, index: _BenchmarkIndex
) -> DataFrame:
    """Add ``item_id`` and the exact weighted Jaccard ``similarity`` to the candidate pairs.

    If a shingle occurs ``n`` times in an item, only its first ``n`` occurrences in a window count
    as overlap. An occurrence counts once it is in the window and the ``n``-th before it has left.
    """
    pair_keys = ["stretch", "item"]
    occurrences = spans.join(
        candidates.select(*pair_keys).distinct(), "stretch"
    ).select(*pair_keys, "size", F.posexplode("shingles").alias("at", "shingle"))

    def with_earliest_start(position: Column, i: Column) -> Column:
        nth_previous = F.get("positions", i - F.col("copies"))
        earliest = F.greatest(position - F.col("size"), nth_previous) + 1
        return F.struct(position.alias("at"), earliest.alias("earliest"))

    deltas = (
        index.contents.attach_to(occurrences, "inner")
        .groupBy(*pair_keys, "size", "shingle", "copies", "weight")
        .agg(F.sort_array(F.collect_list("at")).alias("positions"))
        .select(
            *pair_keys,
            "weight",
            F.inline(F.transform("positions", with_earliest_start)),
        )
        .select(*pair_keys, _explode_weight_deltas(F.col("earliest")))
    )
    overlaps = (
        candidates.unionByName(deltas, allowMissingColumns=True)
        .withColumn(
            "shared",
            F.sum("change").over(Window.partitionBy(*pair_keys).orderBy("start")),
        )
        .filter("change IS NULL AND shared > 0")
    )
    item_totals = index.sketches.selectExpr("item", "item_id", "total AS item_total")
    similarity = F.expr("shared / (total + item_total - shared)")
    return join_lookup(overlaps, item_totals, ["item"], "inner").withColumn(
        "similarity", similarity
    )


def _explode_weight_deltas(earliest: Column) -> Column:
    """Emit two (``start``, ``change``) rows per shingle, so that a running sum includes its
    ``weight`` for windows starting from ``earliest`` through its position, ``at``.
    """
    return F.inline(
        F.array(
            F.struct(
                F.greatest(earliest, F.lit(0)).alias("start"),
                F.expr("weight AS change"),
            ),
            F.struct(F.expr("at + 1 AS start"), F.expr("-weight AS change")),
        )
    )


def _extract_spans(
    texts: DataFrame, index: _BenchmarkIndex, config: MatchConfig
) -> DataFrame:
    """Return one row per document span, with its ``shingles`` and its hash key, ``stretch``.

    A span covers the windows of one ``size`` that start from ``first`` to ``last``. A document
    shorter than that size is a single window.
    """

    def slice_spans(shingles: Column) -> Column:
        def with_shingles(span: Column) -> Column:
            length = span.last - span.first + span.size
            return span.withField("shingles", F.slice(shingles, span.first + 1, length))

        return F.transform("stretches", with_shingles)

    if config.skip_hopeless:
        texts = bloom_join(texts, _find_candidate_spans(texts, index, config), ROW_KEY)
    else:
        texts = texts.withColumn("stretches", _full_text_spans(index, config))
    return (
        texts.select(
            *ROW_KEY,
            "id",
            F.inline(let(_shingle_hashes(config.shingle_words), slice_spans)),
        )
        .filter("size(shingles) >= IF(first = 0, 1, size)")
        .withColumn("stretch", F.xxhash64("size", "shingles"))
    )


def _full_text_spans(index: _BenchmarkIndex, config: MatchConfig) -> Column:
    """Build one full-text span per distinct item size. The longest item bounds the span count."""
    sizes = F.lit(index.sketches.agg(F.collect_set("size")).first()[0]).cast(
        "array<int>"
    )

    def build_spans(shingles: Column) -> Column:
        bounds = F.lit(0).alias("first"), F.array_size(shingles).alias("last")
        return F.transform(sizes, lambda size: F.struct(size.alias("size"), *bounds))

    return let(_shingle_hashes(config.shingle_words), build_spans)


def _find_candidate_spans(
    texts: DataFrame, index: _BenchmarkIndex, config: MatchConfig
) -> DataFrame:
    """Return, per document, spans (``stretches``) covering every window that could match.

    Reaching the similarity threshold takes a minimum share of an item's weight, and so a minimum
    number of shared shingles. Windows that share fewer with all items of their size combined are
    pruned before fingerprinting. The Hamming join finds candidate items for the remaining windows.
    """
    by_item = Window.partitionBy("item")
    total_weight = F.expr("sum(copies * weight)").over(by_item)
    max_weight = F.max("weight").over(by_item)
    min_overlap = F.ceil(config.min_similarity * total_weight / max_weight - 1e-9).cast(
        "int"
    )
    size = F.sum("copies").over(by_item).cast("int")
    benchmark_shingles = (
        index.contents.df.select(
            "shingle", size.alias("size"), min_overlap.alias("needed")
        )
        .groupBy("shingle", "size")
        .agg(F.min("needed").alias("needed"))
    )
    # This scans the whole corpus. Avoid lambdas so whole-stage codegen compiles it into one loop.
    ngrams = _ngrams(F.col("words"), config.shingle_words)
    doc_shingles = (
        texts.select(*ROW_KEY, _normalized_words().alias("words"))
        .select(*ROW_KEY, F.posexplode(ngrams).alias("position", "run"))
        .select(*ROW_KEY, "position", F.xxhash64("run").alias("shingle"))
    )

    def find_window_starts(position: Column, i: Column) -> Column:
        """Return the starts of windows with enough shared shingles, the first at ``position``."""
        earliest = F.get("positions", i + F.col("needed") - 1) - F.col("size") + 1
        first_start = F.greatest(earliest, F.get("positions", i - 1) + 1, F.lit(0))
        return F.when(earliest <= position, F.sequence(first_start, position))

    starts = F.array_compact(F.transform("positions", find_window_starts))
    return (
        bloom_join(doc_shingles, benchmark_shingles, ["shingle"])
        .groupBy(*ROW_KEY, "size")
        .agg(
            F.sort_array(F.collect_set("position")).alias("positions"),
            F.min("needed").alias("needed"),
        )
        .withColumn("start", F.explode(F.flatten(starts)))
        .groupBy(*ROW_KEY, "size", F.expr("start DIV size"))
        .agg(F.min("start").alias("first"), F.max("start").alias("last"))
        .groupBy(*ROW_KEY)
        .agg(F.collect_list(F.struct("size", "first", "last")).alias("stretches"))
    )
