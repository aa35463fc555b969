"""Exact top-k inner product search using vector-approximation files (VA-files).

Each vector is quantized to a grid cell. Scanning the cells gives a lower and upper bound for every
score. Exact vectors are then read in descending order of upper bound (equivalently, ascending
minimum distance) until no remaining candidate can enter the top k (Weber, Schek and Blott,
"A quantitative analysis and performance study for similarity-search methods in high-dimensional
spaces", 1998).

The index is partitioned into pages and the queries into blocks. Each task searches one page for one
block, so its memory use is independent of table size and it emits at most ``k`` rows per query.

Both tables have ``vec_id`` and ``vector``, an array of integers. Rows with a null id, vector or
component are dropped. Duplicate ids are deduplicated by keeping the smallest vector. Shorter
vectors are zero-padded, and scores that overflow are clamped to the int64 range. Other columns are
ignored.
"""

import io
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linernotes.sources.scratch import materialize_with_metrics, stage

CELL_BITS = 6
PAGE_ROWS = 8192

# Maximum number of queries whose score bounds are held in memory at once.
_QUERIES_PER_SCAN = 128
_INT64_INFO = np.iinfo(np.int64)


def to_fixed_point(vector: Column | str, scale: int) -> Column:
    """Convert each component to ``floor(scale * x)``, or null if it is not finite."""

    def quantize(component: Column) -> Column:
        x = component.cast("double")
        return F.when(F.abs(x) < math.inf, F.floor(scale * x))

    return F.transform(vector, quantize)


def build_approximation_file(
    vectors: DataFrame, cell_bits: int = CELL_BITS, page_rows: int = PAGE_ROWS
) -> DataFrame:
    """Build a persistable index with one row per ``page`` of about ``page_rows`` vectors.

    Each page has its own grid with ``2 ** cell_bits`` equal-frequency bins per dimension.
    """
    if not 1 <= cell_bits <= 8:
        raise ValueError("cell_bits must be from 1 to 8")

    def build_page(table: pa.Table) -> pa.Table:
        exact = _to_matrix(table["vector"])
        num_bins = 2**cell_bits
        edges = np.sort(exact, axis=0)[
            np.arange(num_bins + 1) * (len(exact) - 1) // num_bins
        ]
        cells = np.empty(exact.shape, np.uint8)
        for dimension, inner_edges in enumerate(edges[1:-1].T):
            cells[:, dimension] = np.searchsorted(
                inner_edges, exact[:, dimension], side="right"
            )
        arrays = {
            "ids": table["vec_id"].to_numpy(),
            "marks": edges,
            "cells": cells,
            "exact": exact,
        }
        metadata = {"page": table["group"][:1], "pages": table["groups"][:1]}
        return pa.table(
            metadata
            | {name: [_serialize_array(array)] for name, array in arrays.items()}
        )

    schema = "page int, pages int, ids binary, marks binary, cells binary, exact binary"
    return (
        _dealt(vectors, page_rows)[0].groupBy("group").applyInArrow(build_page, schema)
    )


def search_approximation_file(
    pages: DataFrame, queries: DataFrame, k: int, block_rows: int = PAGE_ROWS
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ranks start at 1, and ties go to the smaller id. A query's own id is excluded, and all
    candidates are returned if there are fewer than ``k``. The result is empty if either table is
    empty. ``pages`` is read twice, so it should be persisted or staged.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_tile(page: pa.Table, block: pa.Table) -> pa.Table:
        results = [np.empty((0, 3), np.int64)]
        if len(page) and len(block):
            index = Page(
                **{
                    name: _deserialize_array(page[name][0].as_py())
                    for name in Page.ARRAYS
                }
            )
            ids = block["vec_id"].to_numpy()
            vectors = _to_matrix(block["vector"], index.width)
            for start in range(0, len(ids), _QUERIES_PER_SCAN):
                batch = slice(start, start + _QUERIES_PER_SCAN)
                results += index.search(ids[batch], vectors[batch], k)
        return pa.table(
            dict(zip(("query_id", "vec_id", "score"), np.concatenate(results).T))
        )

    blocks, block_count = _dealt(queries, block_rows)
    page_count = pages.agg(F.max("pages")).first()[0] or 1
    tile_keys = ("page", "group")
    replicated_pages = pages.withColumn("group", _explode_range(block_count)).groupBy(
        *tile_keys
    )
    replicated_blocks = blocks.withColumn("page", _explode_range(page_count)).groupBy(
        *tile_keys
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        replicated_pages.cogroup(replicated_blocks)
        .applyInArrow(search_tile, "query_id long, vec_id long, score long")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


class Page:
    """An in-memory index page. ``exact_reads`` counts the exact vectors read across searches."""

    ARRAYS = ("ids", "marks", "cells", "exact")

    def __init__(
        self, ids: np.ndarray, marks: np.ndarray, cells: np.ndarray, exact: np.ndarray
    ):
        self.width = exact.shape[1]
        self.exact_reads = 0
        self._ids, self._exact = ids, exact
        marks = marks.astype(np.float64)
        low, high = (
            np.take_along_axis(edges, cells, axis=0)
            for edges in (marks[:-1], marks[1:])
        )
        # Widen each cell to cover the worst-case floating-point error of a dot product.
        tolerance = (
            (self.width + 4) * np.finfo(np.float64).eps * (np.abs(low) + np.abs(high))
        )
        self._centres = (low + high) / 2
        self._radii = (high - low) / 2 + tolerance
        self._extent = np.abs(marks).max(axis=0)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> list[np.ndarray]:
        """Return one array of top-k ``(query_id, vec_id, score)`` rows per query."""
        weights = queries.astype(np.float64)
        estimate = weights @ self._centres.T
        margin = np.abs(weights) @ self._radii.T
        lower = np.clip(estimate - margin, _INT64_INFO.min, _INT64_INFO.max)
        upper = np.clip(estimate + margin, _INT64_INFO.min, _INT64_INFO.max)
        may_overflow = np.abs(weights) @ self._extent > _INT64_INFO.max / 2
        results = []
        for query_id, query, low, high, use_bigint in zip(
            query_ids, queries, lower, upper, may_overflow
        ):
            is_eligible = self._ids != query_id
            threshold = _kth_largest(low[is_eligible], k)
            candidates = np.flatnonzero(is_eligible & (high >= threshold))
            candidates = candidates[np.argsort(-high[candidates])]
            scores = self._read(
                query.astype(object) if use_bigint else query, candidates, high, k
            )
            ids = self._ids[candidates[: len(scores)]]
            top = np.lexsort((ids, ~scores))[:k]
            results.append(
                np.column_stack([np.full(len(top), query_id), ids[top], scores[top]])
            )
        return results

    def _read(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        upper_bounds: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Compute exact scores in candidate order, stopping once none can reach the top k."""
        scores = np.empty(0, np.int64)
        while len(scores) < len(candidates):
            batch = candidates[len(scores) : max(k, 2 * len(scores))]
            batch = batch[upper_bounds[batch] >= _kth_largest(scores, k)]
            if not len(batch):
                break
            products = self._exact[batch].astype(query.dtype) @ query
            scores = np.append(
                scores, products.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
            )
        self.exact_reads += len(scores)
        return scores


def _kth_largest(values: np.ndarray, k: int) -> float:
    return float(np.partition(values, -k)[-k]) if len(values) >= k else -math.inf


def _dealt(vectors: DataFrame, rows_per_group: int) -> tuple[DataFrame, int]:
    """Hash valid, deduplicated vectors into groups of about ``rows_per_group`` rows.

    Returns the vectors with ``group`` and ``groups`` columns, and the number of groups.
    """
    valid_vectors, metrics = materialize_with_metrics(
        stage,
        vectors.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.col("vector").cast("array<long>")).alias("vector")),
        rows=F.count("*"),
    )
    num_groups = max(1, math.ceil(metrics["rows"] / rows_per_group))
    group = F.pmod(F.xxhash64("vec_id"), num_groups).cast("int")
    return (
        valid_vectors.withColumns({"group": group, "groups": F.lit(num_groups)}),
        num_groups,
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``width`` (default: the max length)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def _serialize_array(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()


def _deserialize_array(data: bytes) -> np.ndarray:
    return np.load(io.BytesIO(data))
