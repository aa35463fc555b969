"""Streaming jobs for listings: CSV ingestion and incrementally updated aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from linernotes.operators import lineups, profiles
from linernotes.operators.reshape import last_per_key, reindex_by_columns
from linernotes.schemas import NUMERIC_COLUMNS
from linernotes.sources import deliveries
from linernotes.sources.outputs import Table
from linernotes.sources.scratch import resolve_output_folder
from linernotes.streaming.delivery import (
    parquet_append_writer,
    idempotent_batch_writer,
    run_available_now,
    is_batch_committed,
    get_result_table,
    skip_batch,
)
from linernotes.streaming.replay import get_batch_bytes, replay_tracks


def land_csv_files(spark: SparkSession, csv_path: str, output: str) -> DataFrame:
    """Append new CSV files from a directory to a typed table, and return that table.

    Each file is ingested exactly once, with its ``file_name`` on every row. Rerun whenever new
    files arrive.
    """
    listings = deliveries.read_csv_stream(
        spark, csv_path, get_batch_bytes(spark, csv_path)
    )
    run_available_now(parquet_append_writer(listings, output))
    return spark.read.schema(listings.schema).parquet(f"{output}/table")


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the raw delivery as a file stream and summarise the ingested rows by file.

    Returns one row per file that had data, with its row count, rated count, mean popularity and
    explicit count.
    """
    output = resolve_output_folder(spark, output, "ingest")
    delivery = deliveries.write_delivery(
        spark, data_dir, f"{output}/input", replace=False
    )
    return (
        land_csv_files(spark, delivery.current, output)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count("popularity").alias("rated_count"),
            F.avg("popularity").alias("avg_popularity"),
            F.count_if("explicit").alias("explicit_count"),
        )
    )


def numeric_profile_writer(listings: DataFrame, output: str) -> DataStreamWriter:
    """Publish the profile of the numeric columns after each batch. State is one row per column."""

    def publish(table: Table, profile: DataFrame, batch_id: int) -> None:
        count_columns = ["null_count", "non_finite_count", "value_count"]
        table.replace(
            reindex_by_columns(profile, NUMERIC_COLUMNS, count_columns),
            batch_id=batch_id,
        )

    profile = profiles.compute_finite_profile(listings, NUMERIC_COLUMNS)
    return idempotent_batch_writer(profile, output, publish).outputMode("complete")


def stream_numeric_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally profile the numeric columns as the catalogue streams in.

    Useful for monitoring a long-running load. Returns one row per column; NaN and infinite values
    are counted separately so that they do not corrupt the moments.
    """
    output = resolve_output_folder(spark, output, "numeric-profile")
    listings = replay_tracks(spark, data_dir, NUMERIC_COLUMNS, output)
    run_available_now(numeric_profile_writer(listings, output))
    return get_result_table(spark, output).read()


def top_collaborations_writer(
    listings: DataFrame, output: str, k: int = 10
) -> DataStreamWriter:
    """Publish the ``k`` most frequent collaborations after each batch.

    State is three sums per line-up, and each batch upserts only those that changed. The ranking is
    recomputed from the stored sums, because a new solo listing can change the least popular member
    of a line-up that is not in the batch.
    """

    def get_latest_totals(totals: DataFrame) -> DataFrame:
        return last_per_key(totals, ["lineup_key"], "row_count")

    def publish(ranking: Table, changes: DataFrame, batch_id: int) -> None:
        totals = Table(changes.sparkSession, f"{output}/totals")
        if is_batch_committed(totals, batch_id):
            skip_batch(changes)
        else:
            totals.upsert(changes, get_latest_totals, batch_id=batch_id)
        ranking.replace(
            lineups.rank_collaborations(get_latest_totals(totals.read()), k),
            batch_id=batch_id,
        )

    return idempotent_batch_writer(
        lineups.compute_lineup_totals(listings), output, publish
    ).outputMode("update")


def stream_top_collaborations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the ten most frequent collaborations as the catalogue streams in.

    Once all input is processed, the ranking matches ``top_collaborations`` regardless of arrival
    order.
    """
    output = resolve_output_folder(spark, output, "top-collaborations")
    listings = replay_tracks(spark, data_dir, ["artists", "popularity"], output)
    run_available_now(top_collaborations_writer(listings, output))
    ranking = get_result_table(spark, output).read()
    return ranking.select(
        "artists",
        "listing_count",
        "avg_collab_popularity",
        "least_popular_artist",
        "avg_solo_popularity",
    )
