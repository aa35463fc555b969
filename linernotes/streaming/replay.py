"""Replay a stored table as a stream to backfill or catch up in micro-batches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linernotes.schemas import (
    LISTING_KEY,
    LISTING_SCHEMA,
    MESSAGE_SCHEMA,
    UPDATE_SCHEMA,
)
from linernotes.sources.catalogue import get_table_path
from linernotes.sources.files import FileSystem, compute_fingerprint, get_total_bytes
from linernotes.sources.outputs import VersionedOutput

# Maximum input size per batch, unless a single file is larger. A failure reprocesses one batch.
BATCH_BYTES_SETTING = "spark.linernotes.maxBatchBytes"
DEFAULT_BATCH_BYTES = 16 * 1024**3

# Split even a small backlog into about this many batches so that results appear early.
MIN_BATCHES = 3


def get_batch_bytes(spark: SparkSession, path: str) -> int:
    """Return the target micro-batch size in bytes for the files under ``path``."""
    max_bytes = int(spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)))
    return max(1, min(max_bytes, math.ceil(get_total_bytes(spark, path) / MIN_BATCHES)))


def replay_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    columns: Sequence[str],
    output: str,
) -> DataFrame:
    """Stream ``columns`` of all rows of a Parquet table, in batches of bounded size.

    A directory is read in place, and files added later are picked up by the next run. A single
    file would arrive as one batch, so it is first split into chunks under ``output``.
    """
    if FileSystem(spark, path).is_folder(path):
        reader = spark.readStream.option(
            "maxBytesPerTrigger", get_batch_bytes(spark, path)
        )
    else:
        df = spark.read.schema(schema).parquet(path).select(*columns)
        path = _split_into_chunks(df, path, f"{output}/input")
        reader = spark.readStream.option("maxFilesPerTrigger", 1)
    return reader.schema(schema).parquet(path).select(*columns)


def _split_into_chunks(df: DataFrame, source_file: str, path: str) -> str:
    """Split the file only once, as a restarted stream would treat rewritten chunks as new data."""
    spark = df.sparkSession
    chunks = VersionedOutput(spark, path)
    fingerprint = compute_fingerprint(spark, source_file)
    if not chunks.exists:
        with chunks.new_version({"source": fingerprint}) as version_dir:
            batch_fraction = get_batch_bytes(spark, source_file) / get_total_bytes(
                spark, source_file
            )
            rows_per_chunk = math.ceil(df.count() * batch_fraction)
            df.write.option("maxRecordsPerFile", rows_per_chunk).parquet(version_dir)
    elif chunks.facts["source"] != fingerprint:
        raise ValueError(
            f"{path} was cut from another file; stream into a new output folder"
        )
    return chunks.current


def replay_tracks(
    spark: SparkSession, data_dir: str, columns: Sequence[str], output: str
) -> DataFrame:
    """Stream the catalogue's listings."""
    return replay_table(
        spark, get_table_path(data_dir, "tracks"), LISTING_SCHEMA, columns, output
    )


def replay_updates(
    spark: SparkSession, data_dir: str, value_columns: Sequence[str], output: str
) -> DataFrame:
    """Stream the update feed, selecting the message metadata, listing key and ``value_columns``."""
    columns = (*MESSAGE_SCHEMA.names, *LISTING_KEY, *value_columns)
    return replay_table(
        spark, get_table_path(data_dir, "track_updates"), UPDATE_SCHEMA, columns, output
    )
