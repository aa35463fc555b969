"""Corpus processing jobs. Each applies one operator to a full table in a data directory."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.llm import (
    chat,
    decontamination,
    language,
    near_duplicates,
    packing,
    pii,
    quality,
    search,
    sharding,
    warc,
)
from linernotes.llm.additive import AdditiveModel
from linernotes.llm.tables import (
    PIECE_VOCABULARY,
    WORD_TOKENIZER,
    read_table,
    tokenizer_file,
)
from linernotes.operators.skew import join_lookup
from linernotes.sources.scratch import resolve_output_folder, stage

log = logging.getLogger(__name__)

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.linernotes.pseudonymSecret"
_INSECURE_DEFAULT_KEY = "not a secret"


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the configured pseudonymisation key, or an insecure default meant only for testing."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if key is None:
        log.warning(
            "%s is not set, so anyone can reverse the pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return _INSECURE_DEFAULT_KEY if key is None else key


def fit_quality_model(docs: DataFrame, data_dir: str) -> AdditiveModel:
    """Train a quality model on ``docs`` using the labels table, excluding a 20% holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return quality.train_quality_model(docs, labels.filter(~_is_quality_holdout()))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document from 0 to 1 and predict 1 (good) for scores of at least 0.3.

    Labels of ``held_out`` documents are excluded from training, so they can be used for evaluation.
    """
    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        quality.quality_score(fit_quality_model(docs, data_dir), "text").alias("score"),
    ).withColumn("predicted", (F.col("score") >= quality.QUALITY_THRESHOLD).cast("int"))


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pages to deduplicated WARC files, read them back and return per-record metadata.

    A revisit record reports the size and SHA-256 of the original payload, and ``refers_to`` is the
    id of the page that stores it.
    """
    output_dir = resolve_output_folder(spark, output, "archives")
    responses = warc.build_response_records(read_table(spark, data_dir, "pages"))
    warc.write_archives(warc.deduplicate(responses), output_dir)
    payload_stats = {
        "size": F.length("payload").cast("long"),
        "sha256": F.sha2("payload", 256),
    }
    records = warc.read_archives(spark, output_dir).withColumns(payload_stats)
    headers = stage(records.drop("http_headers", "payload"))
    return warc.resolve_revisits(headers, list(payload_stats)).selectExpr(
        "page_id",
        "size AS payload_bytes",
        "sha256 AS payload_digest",
        "record_type",
        "original_page_id AS refers_to",
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    query_every: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Find the top ``k`` neighbours of each embedding whose id is a multiple of ``query_every``.

    Self-matches are excluded. The score is the inner product of the quantised vectors, where each
    component is multiplied by ``scale`` and rounded down.
    """
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", search.to_fixed_point("embedding", scale).alias("vector")
    )
    index_pages = stage(search.build_approximation_file(vectors))
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    return search.search_approximation_file(index_pages, queries, k)


def pseudonymise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document and report the kinds and count of replaced values."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pii.pseudonymise(docs, get_pseudonym_key(spark)).withColumn(
        "pii_count", F.size("pii_kinds")
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences; return each chunk's position and token id CRC."""
    chunks = packing.pack_documents(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(WORD_TOKENIZER, tokenizer_dir),
        payload={"ids_crc32": F.crc32("token_ids")},
    )
    columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    return chunks.select(*columns)


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the match count and best match, if any."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    best_match = F.min_by(
        F.struct("item_id", "start_word", "distance", "similarity"),
        F.struct(-F.col("similarity"), "start_word", "item_id"),
    )
    leaks = (
        decontamination.find_benchmark_passages(docs, benchmark)
        .groupBy("doc_id")
        .agg(F.count("*").alias("items"), best_match.alias("closest"))
    )
    return join_lookup(docs.select("doc_id"), leaks, ["doc_id"]).select(
        "doc_id",
        F.isnotnull("items").alias("contaminated"),
        F.zeroifnull("items").alias("matched_items"),
        "closest.*",
    )


def predict_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict the language of every document using a model trained with a 25% holdout."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _fold_id(4) == 2
    )
    vocabulary_path = tokenizer_file(PIECE_VOCABULARY, tokenizer_dir)
    model = language.train_language_model(docs.filter("NOT held_out"), vocabulary_path)
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def format_chats(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format each conversation as training text, with its loss mask and token count."""
    return format_text_turns(
        read_table(spark, data_dir, "conversations"), tokenizer_dir
    )


def format_text_turns(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations whose turns each consist of a single ``text`` value."""
    parts = F.array(chat.content_part("text", text=F.make_valid_utf8("text")))
    tokenizer_path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    return chat.format_conversations(turns.withColumn("parts", parts), tokenizer_path)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate component."""
    components = near_duplicates.group_near_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Range-partition documents by id into shards of roughly equal byte size.

    ``law`` records the balancing strategy (bytes). Adding a shard shifts every boundary, so
    ``grown_shard`` is always null. Null text gets the size and CRC of an empty string.
    """
    doc_sizes = stage(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            sharding.stored_size("text").alias("size"),
            F.zeroifnull(F.crc32(F.col("text").cast("binary"))).alias("text_crc32"),
            F.lit("bytes").alias("law"),
        )
    )
    assignments = sharding.assign_shards(doc_sizes, shards, F.col("size"), ["doc_id"])
    return assignments.withColumn("grown_shard", F.lit(None).cast("int"))


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def _is_quality_holdout() -> Column:
    return _fold_id(5) == 0
