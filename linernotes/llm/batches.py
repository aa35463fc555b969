"""Array helpers for tasks that process Arrow batches of text."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Approximate amount of text a task processes at once. Peak memory can be up to 40 times this.
SLICE_BYTES = 1024 * 1024
SLICE_ROWS = 8192

# Batches are larger than slices to amortise work that is done once per distinct word.
BATCH_BYTES = 4 * SLICE_BYTES
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Capacity of each worker's word cache, which takes roughly 50 MB when full.
MAX_CACHED_WORDS = 1_000_000


class FlattenedStrings(NamedTuple):
    """The words or lines of several texts in order, each with the index of its source text."""

    values: pa.Array
    owners: np.ndarray


class WordCache:
    """A per-worker FIFO cache of one value per word that persists across tasks."""

    def __init__(
        self, spark: SparkSession, value_type: pa.DataType, size: int = MAX_CACHED_WORDS
    ):
        empty_cache = pa.schema(
            {"word": pa.string(), "value": value_type}
        ).empty_table()
        # Each Python worker keeps its own copy of a broadcast value as long as its tasks use it.
        self._worker = spark.sparkContext.broadcast({"known": empty_cache})
        self._size = size

    def look_up(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return values for distinct ``words``, computing misses and evicting the oldest if full."""
        cached = self._worker.value["known"]
        indices = pc.index_in(cached["word"], words)
        miss_indices = np.setdiff1d(
            np.arange(len(words)), indices.drop_null(), assume_unique=True
        )
        missing_words = words.take(miss_indices)
        new_entries = pa.table(
            [missing_words, compute(missing_words)], schema=cached.schema
        )
        if len(new_entries):
            self._worker.value["known"] = pa.concat_tables([new_entries, cached])[
                : self._size
            ]
        values = pa.concat_tables([cached.filter(indices.is_valid()), new_entries])[
            "value"
        ]
        return values.combine_chunks().take(
            np.argsort(np.append(indices.drop_null(), miss_indices))
        )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit.

    With Spark's default of 64 MB, each task holds several hundred MB of text off-heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices that end on exceeding ``target_bytes`` or reaching ``SLICE_ROWS``."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        overflow_index = np.searchsorted(
            ends, target_bytes + (ends[start - 1] if start else 0), side="right"
        )
        stop = min(int(overflow_index) + 1, start + SLICE_ROWS, len(texts))
        yield slice(start, stop)
        start = stop
    if texts.nbytes > SLICE_BYTES:
        # Workers are reused across tasks and would otherwise retain all memory Arrow allocated.
        pa.default_memory_pool().release_unused()


def flatten_strings(lists: pa.ListArray) -> FlattenedStrings:
    """Flatten a list column, keeping only non-empty strings."""
    values = lists.flatten()
    non_empty = pc.greater(pc.binary_length(values), 0)
    return FlattenedStrings(
        values.filter(non_empty),
        pc.list_parent_indices(lists).filter(non_empty).to_numpy(),
    )


def split_words(texts: pa.Array) -> FlattenedStrings:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    return flatten_strings(pc.ascii_split_whitespace(texts))


def factorize(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values and the indices into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def to_utf8_buffer(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes, and the start offsets followed by the total length."""
    binary = strings.cast(pa.large_binary())
    single_list = pa.LargeListArray.from_arrays([0, len(binary)], binary)
    buffer = pc.binary_join(single_list, pa.scalar(b"", pa.large_binary()))[0].as_py()
    return buffer, lengths_to_offsets(pc.binary_length(binary).to_numpy())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def batches_to_rows(
    batches: Iterable[pa.RecordBatch], at_once: int = 256
) -> Iterator[dict]:
    """Yield rows as dicts, converting only ``at_once`` rows to Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, at_once):
            yield from batch.slice(start, at_once).to_pylist()


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches bounded by both row count and text size."""
    pending, size = [], 0
    for row in rows:
        pending.append(row)
        size += sum(
            len(value) for value in row.values() if isinstance(value, (str, bytes))
        )
        if size >= BATCH_BYTES or len(pending) >= SLICE_ROWS:
            yield pa.RecordBatch.from_pylist(pending, schema)
            pending, size = [], 0
    if pending:
        yield pa.RecordBatch.from_pylist(pending, schema)
