"""Language identification with unigram models over a fixed public subword vocabulary.

Each language assigns a probability to every subword piece. The forward algorithm sums a text's
likelihood over all segmentations, and the probabilities are learned by expectation maximisation
(EM) over the same segmentations (Kudo, "Subword regularization", 2018). Pieces never cross word
boundaries, so the sum factors by word and each distinct word is scored once.

Words are lowercased runs of letters. Runs longer than ``MAX_WORD_LETTERS`` are split into multiple
words, so text is never truncated.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.llm.batches import (
    BATCH_BYTES,
    MAX_CACHED_WORDS,
    WordCache,
    factorize,
    lengths_to_offsets,
    split_words,
    iter_text_slices,
    configure_arrow_batch_size,
)
from linernotes.llm.lattice import Lattice, PieceTrie
from linernotes.sources.scratch import release_staged, stage

UNDETERMINED = "und"
MAX_WORD_LETTERS = 128

# Caps the model at about 100 MB, since it is collected to the driver and broadcast.
MAX_LANGUAGES = 1000

# Probability mass that each language distributes uniformly to cover unseen pieces.
_SMOOTHING = 0.01
# Maximum number of values in a lattice at once. It stores one per byte and language.
_MAX_LATTICE_CELLS = 1_000_000
_MODEL_SCHEMA = pa.schema(
    {
        "language": pa.string(),
        "pieces": pa.list_(pa.binary()),
        "log_probabilities": pa.list_(pa.float32()),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probabilities`` has shape (pieces, languages)."""

    languages: list[str]
    pieces: list[bytes]
    trie: PieceTrie
    log_probabilities: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory, with one row per language."""
        columns = {
            "language": self.languages,
            "pieces": [self.pieces] * len(self.languages),
            "log_probabilities": list(self.log_probabilities.T),
        }
        spark.createDataFrame(pa.table(columns, _MODEL_SCHEMA)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        table = spark.read.parquet(path).toArrow().sort_by("language")
        pieces = table["pieces"][0].as_py() if len(table) else []
        values = pc.list_flatten(table["log_probabilities"]).to_numpy()
        log_probs = values.reshape(len(table), len(pieces)).T.copy()
        return cls(
            table["language"].to_pylist(), pieces, PieceTrie.build(pieces), log_probs
        )


def read_pieces(vocabulary_path: str) -> list[bytes]:
    """Return the pieces of a SentencePiece model that can occur in words, plus all single bytes."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=str(vocabulary_path))
    pieces = {
        piece.replace("▁", " ").encode()
        for piece in vocabulary.id_to_piece(list(range(len(vocabulary))))
        if piece == piece.lower() and regex.fullmatch(r"▁?[\p{L}\p{M}]+", piece)
    }
    return sorted(pieces | {bytes([value]) for value in range(256)})


def train_language_model(
    docs: DataFrame,
    vocabulary_path: str,
    iterations: int = 3,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train on the full text of all ``docs`` with a language label, including duplicate rows.

    The text is scanned once to compute word counts per language. Each EM iteration then runs on
    those counts across the cluster, and only the expected piece counts are collected. Languages
    with no words are omitted from the model.
    """
    configure_arrow_batch_size(docs.sparkSession)
    pieces = read_pieces(vocabulary_path)
    language = F.col(language_column).cast("string").alias("language")
    word_counts = stage(
        docs.select(language, F.make_valid_utf8(text_column).alias("text"))
        .dropna()
        .mapInArrow(_count_words, "language string, word string, count long")
        .groupBy("language", "word")
        .agg(F.sum("count").alias("count"))
    )
    language_rows = (
        word_counts.select("language").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} has more than {MAX_LANGUAGES} values")
    uniform_log_probs = np.full(
        (len(pieces), len(language_rows)), -np.log(len(pieces)), np.float32
    )
    languages = sorted(row.language for row in language_rows)
    model = LanguageModel(languages, pieces, PieceTrie.build(pieces), uniform_log_probs)
    for _ in range(iterations if language_rows else 0):
        counts = _compute_expected_counts(word_counts, model)
        probabilities = (1 - _SMOOTHING) * counts / counts.sum(
            axis=0
        ) + _SMOOTHING / len(pieces)
        model = replace(
            model, log_probabilities=np.log(probabilities).astype(np.float32)
        )
    release_staged(word_counts)
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add each document's most likely language as ``lang_pred``, along with its ``score``.

    The score is the likelihood normalised across languages, and ties are broken by language name.
    Text that is null or has no letters gets ``und`` with score 0, as does all text if the model has
    no languages. Rows are processed independently, without a shuffle. Duplicates are preserved,
    empty input gives empty output, and existing ``lang_pred`` or ``score`` columns are overwritten.
    """
    labels = np.array([*model.languages, UNDETERMINED])
    model_bc = _broadcast_model(docs, model)
    num_languages = max(1, len(model.languages))
    cache_size = 8 * MAX_CACHED_WORDS // max(8, num_languages)
    cache = WordCache(
        docs.sparkSession, pa.list_(pa.float32(), num_languages), cache_size
    )
    configure_arrow_batch_size(docs.sparkSession)

    def score_tokens(tokens: pa.Array) -> pa.Array:
        values = text_log_likelihoods(tokens, *_load_broadcast_model(model_bc)).astype(
            np.float32
        )
        return pa.FixedSizeListArray.from_arrays(values.ravel(), num_languages)

    def score_texts(texts: pa.Array) -> np.ndarray:
        """Sum the scores of each text's whitespace-delimited tokens, most of which are cached."""
        tokens, text_indices = split_words(texts.cast(pa.string()))
        distinct_tokens, codes = factorize(tokens)
        token_scores = (
            cache.look_up(distinct_tokens, score_tokens)
            .flatten()
            .to_numpy()
            .reshape(-1, num_languages)
        )
        return _sum_by_text(token_scores.T, codes, text_indices, len(texts))

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        label_ids = np.full(len(texts), len(labels) - 1)
        scores = np.zeros(len(texts))
        for rows in iter_text_slices(texts, BATCH_BYTES) if len(labels) > 1 else ():
            log_likelihoods = score_texts(texts[rows])
            has_letters = (
                pc.match_substring_regex(texts[rows], r"\pL")
                .fill_null(False)
                .to_pylist()
            )
            likelihood_ratios = np.exp(
                log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
            )
            label_ids[rows] = np.where(
                has_letters, log_likelihoods.argmax(axis=1), label_ids[rows]
            )
            scores[rows] = np.where(has_letters, 1 / likelihood_ratios.sum(axis=1), 0)
        return pa.StructArray.from_arrays(
            [labels[label_ids], scores], ["lang_pred", "score"]
        )

    prediction = F.col("score")
    return docs.withColumn(
        "score", predict_language(F.make_valid_utf8(text_column))
    ).withColumns({"lang_pred": prediction["lang_pred"], "score": prediction["score"]})


def text_log_likelihoods(
    texts: pa.Array, trie: PieceTrie, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute the log likelihood of each text (rows) in each language (columns)."""
    words, codes, text_indices = _extract_words(texts)
    num_languages = log_probabilities.shape[1]
    word_scores = np.empty((num_languages, len(words)), np.float32)
    for word_slice in iter_text_slices(words, _MAX_LATTICE_CELLS // num_languages):
        word_scores[:, word_slice] = (
            Lattice(words[word_slice], trie).log_likelihoods(log_probabilities).T
        )
    return _sum_by_text(word_scores, codes, text_indices, len(texts))


def _sum_by_text(
    word_scores: np.ndarray, codes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(text_indices, row[codes], num_texts) for row in word_scores]
    )


def _extract_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct space-prefixed words, and each occurrence's word index and text index."""
    tokens, token_text_indices = split_words(texts)
    distinct_tokens, token_codes = factorize(tokens)
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(distinct_tokens), r"[^\pL\pM]+", " "
    )
    if pc.binary_length(normalised).to_numpy().max(initial=0) > MAX_WORD_LETTERS:
        normalised = pc.replace_substring_regex(
            normalised, f"[^ ]{{{MAX_WORD_LETTERS}}}", r"\0 "
        )
    words, token_indices = split_words(normalised)
    distinct_words, codes = factorize(words)
    offsets = lengths_to_offsets(
        np.bincount(token_indices, minlength=len(distinct_tokens))
    )
    occurrences = pa.LargeListArray.from_arrays(offsets, codes).take(token_codes)
    text_indices = np.repeat(token_text_indices, np.diff(offsets)[token_codes])
    return (
        pc.binary_replace_slice(distinct_words, 0, 0, " "),
        occurrences.flatten().to_numpy(),
        text_indices,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_text_slices(batch["text"], BATCH_BYTES):
            words, codes, text_indices = _extract_words(batch["text"][rows])
            languages, language_codes = factorize(batch["language"][rows])
            pair_keys = (
                codes.astype(np.int64) * len(languages) + language_codes[text_indices]
            )
            pair_keys, counts = np.unique(pair_keys, return_counts=True)
            word_ids, language_ids = np.divmod(pair_keys, len(languages))
            yield pa.record_batch(
                {
                    "language": languages.take(language_ids),
                    "word": words.take(word_ids),
                    "count": counts,
                }
            )


def _compute_expected_counts(
    word_counts: DataFrame, model: LanguageModel
) -> np.ndarray:
    """Compute expected piece counts per language over all segmentations (the E-step)."""
    model_bc = _broadcast_model(word_counts, model)
    languages = model.languages

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trie, log_probabilities = _load_broadcast_model(model_bc)
        counts = np.zeros(log_probabilities.shape)
        for batch in batches:
            for rows in iter_text_slices(batch["word"], _MAX_LATTICE_CELLS):
                language_ids = pc.index_in(
                    batch["language"][rows], pa.array(languages)
                ).to_numpy()
                weights = batch["count"][rows].to_numpy()
                lattice = Lattice(batch["word"][rows], trie)
                lattice.add_expected_counts(
                    counts, log_probabilities, language_ids, weights
                )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counts.ravel()[nonzero_indices]}
        )

    totals = (
        word_counts.mapInArrow(compute_partition_counts, "cell long, count double")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(model.log_probabilities.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _broadcast_model(df: DataFrame, model: LanguageModel):
    """Broadcast the model as plain arrays so executors can deserialise it without this package."""
    return df.sparkSession.sparkContext.broadcast(
        (tuple(model.trie), model.log_probabilities)
    )


def _load_broadcast_model(model_bc) -> tuple[PieceTrie, np.ndarray]:
    trie, log_probabilities = model_bc.value
    return PieceTrie(*trie), log_probabilities
