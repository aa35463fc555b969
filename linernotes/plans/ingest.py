"""Ingestion and export jobs: load CSV deliveries, then validate, clean and export listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.operators import cleaning, validation
from linernotes.schemas import LISTING_SCHEMA
from linernotes.sources import deliveries
from linernotes.sources.catalogue import (
    read_column_rules,
    read_export_records,
    read_genres,
    read_tracks,
)
from linernotes.sources.outputs import Table
from linernotes.sources.results import ResultFolder
from linernotes.sources.scratch import resolve_output_folder, stage


def load_tracks_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the raw delivery as CSV files and load them into a typed listings table.

    The table is committed only if its row count matches the number of delivered data records.
    """
    output = resolve_output_folder(spark, output, "load")
    delivery = deliveries.write_delivery(spark, data_dir, f"{output}/delivery")
    listings = deliveries.read_csv(spark, delivery.current)
    table = Table(spark, f"{output}/listings")
    return table.replace(listings, expected_rows=delivery.facts["record_count"]).read()


def validate_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loaded, empty, missing and unparseable cells in each column of the raw delivery.

    Loading silently converts invalid cells to null, so run this to see what would be lost.
    Returns one row per column, whose four counts sum to the number of data records.
    """
    records = deliveries.filter_data_records(read_export_records(spark, data_dir))
    return validation.count_cell_outcomes(records)


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the raw delivery into a typed ``accepted`` table and a ``quarantine`` table.

    Records are parsed once. The accepted table is committed last, and only if the two row counts
    sum to the number of data records. Returns the quarantined records.
    """
    output = resolve_output_folder(spark, output, "quarantine")
    records = deliveries.filter_data_records(read_export_records(spark, data_dir))
    is_rejected = F.isnotnull("reason")
    validated = stage(
        validation.validate_records(records).withColumn(
            "raw_text", F.when(is_rejected, F.col("raw_text"))
        )
    )
    validation_columns = ("cell_count", "reason", "first_bad_column")
    quarantine = Table(spark, f"{output}/quarantine").replace(
        validated.filter(is_rejected).select(*records.columns, *validation_columns)
    )
    Table(spark, f"{output}/accepted").replace(
        validated.filter(~is_rejected).select(*LISTING_SCHEMA.names),
        expected_rows=records.count() - quarantine.facts["rows_written"],
    )
    return quarantine.read()


def validate_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every numeric column of the catalogue against its documented range.

    Sentinel values such as a popularity of -1 load without error and then bias the means. Returns
    one row per rule, with counts of null, NaN, below-range, above-range and valid values and the
    first listing that violates the rule.
    """
    return validation.check_ranges(
        read_tracks(spark, data_dir), read_column_rules(spark, data_dir)
    )


def misspelt_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find genre labels missing from the genre table and suggest a correction for each.

    Reports treat a misspelt label as a separate genre. Returns one row per unknown label, with its
    listing count; ``suggested_genre`` is null if the label needs manual review.
    """
    return cleaning.suggest_genre_corrections(
        read_tracks(spark, data_dir), read_genres(spark, data_dir)
    )


def clean_catalogue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the catalogue cleaned of duplicate rows, misspellings and invalid values.

    Other jobs read the raw listings; this table is for consumers that need cleaned data. It has
    the catalogue's columns plus the audit columns ``copy_count`` and ``repaired_columns``.
    """
    cleaned = cleaning.clean_listings(
        read_tracks(spark, data_dir),
        read_genres(spark, data_dir),
        read_column_rules(spark, data_dir),
    )
    return (
        Table(spark, resolve_output_folder(spark, output, "clean"))
        .replace(cleaned)
        .read()
    )


def export_tracks_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the catalogue as JSON records, overwriting any previous export, and read it back.

    Records are written to the folder ``<output>/tracks.json`` for consumers that cannot read
    Parquet. Each record has all 21 fields, including nulls, and the returned rows match the source
    listings.
    """
    folder = ResultFolder(spark, resolve_output_folder(spark, output, "export"))
    folder.write_records("tracks.json", read_tracks(spark, data_dir))
    return folder.read("tracks.json", LISTING_SCHEMA)
