"""Pack tokenized documents into fixed-length sequences with little padding.

Uses the online sum-of-squares bin packing algorithm (Csirik, Johnson, Kenyon, Orlin, Shor and
Weber, 2006). It keeps windows open at many different fill levels, so most incoming chunks find an
exact fit. The corpus is hash-partitioned into independent streams, which are packed in parallel.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from linernotes.llm.batches import (
    BATCH_BYTES,
    lengths_to_offsets,
    iter_text_slices,
    configure_arrow_batch_size,
)
from linernotes.llm.tokens import TextEncoder
from linernotes.operators.skew import get_shuffle_partitions

SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 2

# Each stream ends with some partially filled windows. At this size the overhead is well under 1%.
DOCS_PER_STREAM = 16_384

_TOKEN_ID_BYTES = 4


class SumOfSquaresPacker:
    """Online bin packer that places each chunk to minimise the sum of squared ``counts``.

    ``counts[level]`` is the number of open windows that hold ``level`` tokens. Empty and full
    windows are excluded.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int32)
        self.window_count = 0
        self._windows_at = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk and return its window id and offset. Ties go to the fullest window."""
        max_level = self.capacity - length
        source_counts = self.counts[: max_level + 1]
        target_counts = self.counts[length:]
        source_deltas = np.where(
            source_counts > 0, 1 - 2 * source_counts, np.iinfo(np.int32).max // 2
        )
        target_deltas = 2 * target_counts + 1
        source_deltas[0] = target_deltas[max_level] = 0
        level = max_level - int((source_deltas + target_deltas)[::-1].argmin())
        if level:
            window_id = self._windows_at[level].pop()
            self.counts[level] -= 1
        else:
            window_id = self.window_count
            self.window_count += 1
        if level < max_level:
            self._windows_at[level + length].append(window_id)
            self.counts[level + length] += 1
        return window_id, level


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
    docs_per_stream: int = DOCS_PER_STREAM,
    payload: Mapping[str, Column] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and assign its chunks to positions in sequences.

    Only documents longer than ``window`` are split, into full windows plus a remainder. Returns one
    row per chunk: the id, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``token_ids`` (little-endian uint32), ``sequence_id`` and ``offset``. ``payload`` replaces
    ``token_ids`` with derived columns, which avoids shuffling the token ids.

    Null or empty text produces only the EOS token. Duplicate rows and rows with null ids are packed
    normally, other columns are dropped, and empty input gives empty output. Streams are assigned by
    hash and packed in id order, so the result does not depend on input partitioning.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        F.col(id_column).alias("id"), F.make_valid_utf8(text_column).alias("text")
    )
    num_streams = max(1, math.ceil(texts.count() / docs_per_stream))
    chunks = _tokenize_and_chunk(
        texts, TextEncoder(docs.sparkSession, tokenizer_path), window, eos_id
    )
    if payload is None:
        payload = {"token_ids": F.col("token_ids")}
    hashed_chunks = chunks.select(
        *chunks.drop("token_ids").columns,
        *(column.alias(name) for name, column in payload.items()),
        F.xxhash64("id", "start", "token_ids").alias("draw"),
    )
    return _pack_chunks(hashed_chunks, window, num_streams).withColumnRenamed(
        "id", id_column
    )


def assemble_sequences(
    chunks: DataFrame, window: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into one training row per ``sequence_id``.

    ``token_ids`` are padded to ``window``. ``piece_lengths`` define the attention mask boundaries.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    pad_hex = F.lit(pad_id.to_bytes(_TOKEN_ID_BYTES, "little").hex())
    padding = F.unhex(F.repeat(pad_hex, (window - F.col("token_count")).cast("int")))
    tokens = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"), F.sum("length").alias("token_count"))
        .select(
            "sequence_id",
            F.concat(tokens, padding).alias("token_ids"),
            "token_count",
            F.col("pieces.length").alias("piece_lengths"),
        )
    )


def _tokenize_and_chunk(
    texts: DataFrame, encoder: TextEncoder, window: int, eos_id: int
) -> DataFrame:
    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, token_counts = encoder.encode(batch["text"])
        ids = np.insert(ids, np.cumsum(token_counts), eos_id).astype("<u4", copy=False)
        doc_tokens = token_counts + 1
        chunk_counts = -(-doc_tokens // window)
        doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        starts = (
            np.arange(len(doc_indices)) - lengths_to_offsets(chunk_counts)[doc_indices]
        ) * window
        lengths = np.minimum(window, doc_tokens[doc_indices] - starts)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths) * _TOKEN_ID_BYTES),
            pa.py_buffer(ids),
        ]
        token_ids = pa.Array.from_buffers(pa.large_binary(), len(doc_indices), buffers)
        columns = [
            batch["id"].take(doc_indices),
            starts,
            lengths,
            doc_tokens[doc_indices],
        ]
        return pa.record_batch(
            [*columns, token_ids.cast(pa.binary())], names=schema.names
        )

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"], BATCH_BYTES):
                yield chunk_batch(batch[rows])

    schema = _schema_with_long_fields(
        texts.select("id"), "start", "length", "doc_tokens"
    )
    return texts.mapInArrow(chunk_partition, schema.add("token_ids", BinaryType()))


def _pack_chunks(chunks: DataFrame, window: int, num_streams: int) -> DataFrame:
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream = packer = None
        for batch in batches:
            placements = np.empty((2, len(batch)), np.int64)
            chunk_rows = zip(batch["stream"].to_pylist(), batch["length"].to_pylist())
            for index, (stream, length) in enumerate(chunk_rows):
                if stream != current_stream:
                    current_stream = stream
                    packer = SumOfSquaresPacker(window)
                window_id, offset = packer.place(length)
                placements[:, index] = window_id * num_streams + stream, offset
            passthrough_columns = batch.drop_columns(["draw", "stream"]).columns
            yield pa.record_batch(
                [*passthrough_columns, *placements], names=schema.names
            )

    schema = _schema_with_long_fields(chunks.drop("draw"), "sequence_id", "offset")
    return (
        chunks.withColumn("stream", F.pmod("draw", num_streams).cast("int"))
        .repartitionById(min(num_streams, get_shuffle_partitions(chunks)), "stream")
        .sortWithinPartitions("stream", "id", "start", "draw")
        .mapInArrow(pack_partition, schema)
    )


def _schema_with_long_fields(df: DataFrame, *names: str) -> StructType:
    schema = StructType(list(df.schema))
    for name in names:
        schema.add(name, LongType())
    return schema
