"""The input tables, each stored as ``<data_dir>/<name>.parquet`` and read with a fixed schema."""

from pyspark.sql import DataFrame, SparkSession

from linernotes import schemas


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loaded catalogue, one row per listing."""
    return spark.read.schema(schemas.LISTING_SCHEMA).parquet(
        get_table_path(data_dir, "tracks")
    )


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed of refetched, new and removed listings."""
    return spark.read.schema(schemas.UPDATE_SCHEMA).parquet(
        get_table_path(data_dir, "track_updates")
    )


def read_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an unparsed delivery of listings, one row per CSV record."""
    path = get_table_path(data_dir, "export_records")
    return spark.read.schema(schemas.EXPORT_RECORD_SCHEMA).parquet(path)


def read_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table that maps each known genre to its family."""
    return spark.read.schema(schemas.GENRE_SCHEMA).parquet(
        get_table_path(data_dir, "genres")
    )


def read_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documented valid range of each numeric column."""
    path = get_table_path(data_dir, "column_rules")
    return spark.read.schema(schemas.COLUMN_RULE_SCHEMA).parquet(path)
