"""Helpers for exactly-once processing: message deduplication and idempotent batch commits."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from linernotes.sources.outputs import Table

_DEDUPLICATION_SALTS = 64


def deduplicate_messages(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate messages by ``id_column``, no matter how late a duplicate arrives.

    There is no watermark, so the state holds every id. Spark does not deduplicate before the
    shuffle, so a salted first pass spreads a heavily duplicated id across tasks to avoid skew.
    """
    salted = stream.withColumn("_lane", F.spark_partition_id() % _DEDUPLICATION_SALTS)
    return (
        salted.dropDuplicates([id_column, "_lane"])
        .drop("_lane")
        .dropDuplicates([id_column])
    )


def get_result_table(spark: SparkSession, output: str) -> Table:
    """Return the result table in a streaming job's output directory."""
    return Table(spark, f"{output}/table")


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether an earlier run already committed this batch to the table."""
    return table.facts.get("batch_id", -1) >= batch_id


def skip_batch(batch: DataFrame) -> None:
    """Write a batch to the no-op sink. Spark commits its state only if all rows are consumed."""
    batch.write.format("noop").mode("append").save()


def idempotent_batch_writer(
    stream: DataFrame, output: str, commit: Callable[[Table, DataFrame, int], object]
) -> DataStreamWriter:
    """Return a writer that calls ``commit(table, batch, batch_id)`` for each uncommitted batch.

    ``commit`` must record the ``batch_id`` in the commit metadata.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table = get_result_table(batch.sparkSession, output)
        if is_batch_committed(table, batch_id):
            skip_batch(batch)
        else:
            commit(table, batch, batch_id)

    return _checkpointed_writer(stream, output).foreachBatch(process_batch)


def parquet_append_writer(stream: DataFrame, output: str) -> DataStreamWriter:
    """Return a Parquet append writer. The file sink's metadata log hides uncommitted batches."""
    return (
        _checkpointed_writer(stream, output)
        .format("parquet")
        .option("path", f"{output}/table")
    )


def _checkpointed_writer(stream: DataFrame, output: str) -> DataStreamWriter:
    return stream.writeStream.option("checkpointLocation", f"{output}/checkpoint")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data in micro-batches, then stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
