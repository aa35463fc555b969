"""CSV deliveries: writing raw records as files, and parsing files into typed listings.

A multiline CSV file is not splittable, so a single task reads all of it. The writers therefore
store each file as a directory of chunks of bounded size::

    delivery/source=listings.csv~/piece=0/part-00000.txt

The readers accept this layout as well as a plain directory of CSV files. Split a file that is too
large for one task with ``records.read_records`` first.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from linernotes.functions.cells import truncate_record, cast_field
from linernotes.schemas import LISTING_SCHEMA
from linernotes.sources.catalogue import read_export_records, get_table_path
from linernotes.sources.files import compute_fingerprint
from linernotes.sources.outputs import VersionedOutput
from linernotes.sources.scratch import materialize_with_metrics

# The parser fails on records with more fields than this. The writer truncates them well below it.
MAX_CELLS = 250_000

# The delivery format: one header record, quotes escaped by doubling, line breaks inside quotes.
CSV_FORMAT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "multiLine": True,
    "maxColumns": MAX_CELLS,
    # Left at its default, this option makes the parser drop NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
}

RECORDS_PER_CHUNK = 500_000

# Appended to every file name, so that an empty name still gives a non-empty partition value.
_FILE_NAME_DELIMITER = "~"

# Characters in a URL-encoded name that a partition path would escape again, and their substitutes.
_ESCAPED, _STAND_INS = "%*", "~!"


def filter_data_records(records: DataFrame) -> DataFrame:
    """Filter headers and empty lines out of the raw records."""
    return records.filter((F.col("record_no") != 0) & (F.col("raw_text") != ""))


def write_csv_files(
    records: DataFrame,
    path: str,
    records_per_piece: int = RECORDS_PER_CHUNK,
    **metadata,
) -> VersionedOutput:
    """Write raw records as CSV files in record order, with the standard header on each chunk.

    The number of data records written is stored in the result's ``facts["record_count"]``, so that
    the load can be reconciled against it.
    """
    chunk_window = Window.partitionBy("source", "piece").orderBy("record_no")
    header = F.when(
        F.row_number().over(chunk_window) == 1, ",".join(LISTING_SCHEMA.names)
    )
    safe_name = F.translate(F.url_encode("file_name"), _ESCAPED, _STAND_INS)
    text = F.col("raw_text")
    parsable_text = F.when(F.octet_length(text) < MAX_CELLS, text).otherwise(
        truncate_record(text, len(LISTING_SCHEMA))
    )
    lines = (
        filter_data_records(records)
        .withColumn("source", F.concat(safe_name, F.lit(_FILE_NAME_DELIMITER)))
        .withColumn("piece", F.floor(F.col("record_no") / records_per_piece))
        .withColumn("line", F.concat_ws("\n", header, parsable_text))
        .sortWithinPartitions("source", "piece", "record_no")
        .select("source", "piece", "line")
    )
    delivery = VersionedOutput(records.sparkSession, path)
    with delivery.new_version(metadata) as version_dir:
        _, metrics = materialize_with_metrics(
            lambda df: df.write.partitionBy("source", "piece").text(version_dir),
            lines,
            record_count=F.count("*"),
        )
        metadata.update(metrics)
    return delivery


def write_delivery(
    spark: SparkSession, data_dir: str, path: str, replace: bool = True
) -> VersionedOutput:
    """Write the raw records in ``data_dir`` as CSV files, unless ``path`` is already up to date.

    Raises ``ValueError`` if ``path`` holds a different delivery and ``replace`` is false.
    """
    fingerprint = compute_fingerprint(spark, get_table_path(data_dir, "export_records"))
    delivery = VersionedOutput(spark, path)
    if delivery.facts.get("source") == fingerprint:
        return delivery
    if delivery.exists and not replace:
        raise ValueError(f"{path} holds another delivery; use a new output folder")
    return write_csv_files(
        read_export_records(spark, data_dir), path, source=fingerprint
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType = LISTING_SCHEMA
) -> DataFrame:
    """Read a CSV file, or all files under a directory, mapping fields to ``schema`` by position.

    Headers are skipped without validation. A missing, empty or malformed field becomes null and
    the rest of its row is kept; extra fields are dropped.
    """
    return _read_csv_as_strings(spark.read, path, schema).select(*_cast_columns(schema))


def read_csv_stream(
    spark: SparkSession,
    path: str,
    batch_bytes: int,
    schema: StructType = LISTING_SCHEMA,
) -> DataFrame:
    """Stream incoming CSV files, parsing them like ``read_csv`` and adding ``file_name``."""
    raw_df = _read_csv_as_strings(
        spark.readStream.option("maxBytesPerTrigger", batch_bytes), path, schema
    )
    return raw_df.select(
        *_cast_columns(schema), _original_file_name().alias("file_name")
    )


def _read_csv_as_strings(reader, path: str, schema: StructType) -> DataFrame:
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    return (
        reader.schema(string_schema)
        .options(recursiveFileLookup=True, **CSV_FORMAT)
        .csv(path)
    )


def _cast_columns(schema: StructType) -> list[Column]:
    return [
        cast_field(F.col(field.name), field.dataType).alias(field.name)
        for field in schema
    ]


def decoded_file_name() -> Column:
    """Return the URL-decoded name of each row's input file."""
    encoded_name = F.substring_index("_metadata.file_path", "/", -1)
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))


def _original_file_name() -> Column:
    """Return the name of each row's original delivery file, whether stored whole or in chunks."""
    pattern = rf"/source=([^/]*){_FILE_NAME_DELIMITER}/piece=[^/]+/[^/]+$"
    path = F.col("_metadata.file_path")
    name = F.url_decode(
        F.translate(F.regexp_extract(path, pattern, 1), _STAND_INS, _ESCAPED)
    )
    return F.when(path.rlike(pattern), name).otherwise(decoded_file_name())
