"""Five-stage pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory that also
contains ``labels`` and ``benchmark``. Every stage except the last preserves its input columns,
regardless of their names. Texts are never truncated, all columns are nullable, and empty input
produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.llm import decontamination, jobs, near_duplicates, packing, pii, quality
from linernotes.llm.tables import WORD_TOKENIZER, read_table, tokenizer_file
from linernotes.session import build_session
from linernotes.sources.scratch import release_staged, stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is treated as empty.

    Duplicate rows are kept or dropped together. If ``docs`` has no labelled rows, all are kept.
    """
    return quality.drop_low_quality(docs, jobs.fit_quality_model(docs, sf_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Identical rows count as duplicates. All texts without words, including nulls, form one group.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII, preserving all rows, nulls and text lengths."""
    return docs.withColumn(
        "text", pii.pseudonymise_text(F.col("text"), jobs.get_pseudonym_key(spark))
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ids, their CRC and its position in a sequence.

    Null or empty text yields only the end token id. Duplicate rows are packed like any other.
    """
    chunks = packing.pack_documents(docs, tokenizer_file(WORD_TOKENIZER))
    return chunks.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        staged_df = stage(transform(spark, docs, sf_dir))
        release_staged(docs)
        docs = staged_df
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    packing.assemble_sequences(run(build_session(), sys.argv[1])).write.parquet(
        sys.argv[2]
    )
