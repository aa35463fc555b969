"""Split CSV files of any size into raw records, using multiple tasks per file.

Spark's CSV reader assigns a whole file to one task in multiline mode. This module reads a file as
plain lines, block by block. A line starts a record if an even number of quotes precedes it, which
each block can determine from just the quote counts of the preceding blocks.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from linernotes.sources.deliveries import decoded_file_name

# A block with more lines than this, all inside one quoted field, is treated as an unclosed quote.
MAX_QUOTED_LINES = 10_000


def _block_window() -> WindowSpec:
    return Window.partitionBy("file_name", "block").orderBy("line")


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its quote count and the ``parity`` of preceding quotes in its block."""
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    lines = spark.read.text(path, lineSep="\n").select(
        decoded_file_name().alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        F.col("value").alias("text"),
        quote_count.alias("quotes"),
    )
    return lines.withColumn(
        "parity", (F.sum("quotes").over(_block_window()) - F.col("quotes")) % 2
    )


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Compute each block's record offset and the ``start_parity`` of lines that start a record."""
    file_window = Window.partitionBy("file_name").orderBy("block")
    record_count = F.when(F.col("start_parity") == 0, F.col("even_lines")).otherwise(
        F.col("lines") - F.col("even_lines")
    )
    has_unclosed_quote = (record_count == 0) & (F.col("lines") > MAX_QUOTED_LINES)
    error_message = F.format_string(
        "%s has an unclosed quote before byte %d", "file_name", "block"
    )
    records_before = F.when(has_unclosed_quote, F.raise_error(error_message)).otherwise(
        F.sum(record_count).over(file_window) - record_count
    )
    return (
        lines.groupBy("file_name", "block")
        .agg(
            F.sum("quotes").alias("quotes"),
            F.count("*").alias("lines"),
            F.count_if(F.col("parity") == 0).alias("even_lines"),
        )
        .withColumn(
            "start_parity", (F.sum("quotes").over(file_window) - F.col("quotes")) % 2
        )
        .select(
            "file_name", "block", "start_parity", records_before.alias("records_before")
        )
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 CSV file, or a flat directory of them, as ``export_records`` rows.

    Quotes must be balanced, which holds when every field containing a quote is itself quoted.
    """
    lines = _read_lines(spark, path)
    running_record_count = F.count_if(F.col("parity") == F.col("start_parity")).over(
        _block_window()
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line", "text")))
    return (
        lines.join(_compute_block_offsets(lines), ["file_name", "block"])
        .withColumn("record_no", F.col("records_before") + running_record_count - 1)
        .groupBy("file_name", "record_no")
        .agg(
            F.regexp_replace(F.array_join(sorted_lines.text, "\n"), r"\r\z", "").alias(
                "raw_text"
            )
        )
        .select(F.monotonically_increasing_id().alias("record_id"), "*")
    )
