import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from linernotes.llm import jobs
from linernotes.llm.language import (
    LanguageModel,
    identify_languages,
    text_log_likelihoods,
    train_language_model,
)
from linernotes.llm.lattice import Lattice, PieceTrie
from linernotes.llm.tables import PIECE_VOCABULARY, tokenizer_file
from tests.helpers import collect_tuples
from tests.llm.corpus import make_documents_df, prose, table, with_colliding_columns

PIECES = [bytes([value]) for value in range(256)] + [
    b" a",
    b"ab",
    b" aba",
    b"bab",
    "é".encode(),
]
TRIE = PieceTrie.build(PIECES)
LABELLED_SCHEMA = "text string, lang string"


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    prefix_matches = [
        (n, word[len(piece) :])
        for n, piece in enumerate(PIECES)
        if word.startswith(piece)
    ]
    return [
        [n, *rest]
        for n, remainder in prefix_matches
        for rest in enumerate_segmentations(remainder)
    ]


def generate_cyrillic_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("абвгдежзик", k=5)) for _ in range(num_words))


@pytest.fixture(scope="module")
def probabilities() -> np.ndarray:
    return np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), 2).T


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (prose(1, 300), "xx"),
        (prose(1, 300), "twin"),
        (generate_cyrillic_text(2, 300), "yy"),
    ] * 2
    rows += [(None, "zz"), ("123", "zz"), (generate_cyrillic_text(3, 50), None)]
    docs = with_colliding_columns(
        spark.createDataFrame(rows, LABELLED_SCHEMA), "language", "word"
    )
    return train_language_model(docs, tokenizer_file(PIECE_VOCABULARY))


def test_likelihood_sums_over_all_segmentations(probabilities):
    texts = {"Abab, éa!\nabab": " abab éa abab", "b2b": " b b", "": "", None: ""}
    actual = text_log_likelihoods(pa.array(list(texts)), TRIE, np.log(probabilities))
    for row, normalised in zip(actual, texts.values()):
        total = sum(
            probabilities[piece_ids].prod(axis=0)
            for piece_ids in enumerate_segmentations(normalised.encode())
        )
        assert row == pytest.approx(np.log(total), rel=1e-6)


def test_expected_counts_weight_segmentations_by_posterior(probabilities):
    words = [" abab", " abab", " ébab"]
    columns = np.array([0, 1, 1])
    weights = np.array([3, 1, 2])
    actual, expected = np.zeros((2, len(PIECES), 2))
    lattice = Lattice(pa.array(words), TRIE)
    lattice.add_expected_counts(actual, np.log(probabilities), columns, weights)
    for word, column, weight in zip(words, columns, weights):
        segmentations = [
            (piece_ids, probabilities[piece_ids, column].prod())
            for piece_ids in enumerate_segmentations(word.encode())
        ]
        for piece_ids, likelihood in segmentations:
            np.add.at(
                expected[:, column],
                piece_ids,
                weight * likelihood / sum(p for _, p in segmentations),
            )
    assert actual == pytest.approx(expected)


def test_held_out_accuracy_meets_threshold(spark, sample):
    true_labels = {row["doc_id"]: row["lang"] for row in table(sample, "documents")}
    rows = jobs.predict_languages(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    docs = make_documents_df(
        spark,
        [generate_cyrillic_text(n, 9) if n % 2 else prose(n, 9) for n in range(40)],
    )
    labelled_df = docs.selectExpr(
        "*", "if(crc32(string(doc_id)) % 4 = 2, 'hidden', 'shown') AS lang"
    )
    labelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    result = (
        jobs.predict_languages(spark, str(tmp_path))
        .select("held_out", "lang_pred")
        .distinct()
    )
    assert collect_tuples(result) == [(False, "shown"), (True, "shown")]


def test_identification_handles_edge_cases_ties_and_long_texts(spark, model):
    assert model.languages == ["twin", "xx", "yy"]
    long_text = f"{prose(5, 2000)} {generate_cyrillic_text(6, 300_000)}"
    rows = [
        (0, None),
        (1, ""),
        (2, "12 - ́?"),
        (3, prose(4, 9)),
        (4, long_text),
        (5, "ж" * 200_000),
    ]
    docs = with_colliding_columns(
        make_documents_df(spark, rows + [(None, "Да")] * 2), "score", "lang_pred"
    )
    result = identify_languages(docs, model)
    assert result.columns == docs.columns
    _, languages, scores = zip(*collect_tuples(result, "doc_id", "lang_pred", "score"))
    assert languages == ("und", "und", "und", "twin", "yy", "yy", "yy", "yy")
    assert scores == pytest.approx((0, 0, 0, 0.5, 1, 1, 1, 1), abs=0.01)


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded = LanguageModel.load(spark, str(tmp_path / "model"))
    assert (loaded.languages, loaded.pieces) == (model.languages, model.pieces)
    assert (loaded.log_probabilities == model.log_probabilities).all()


def test_training_and_identification_handle_empty_input(spark, model):
    empty_df = spark.createDataFrame([], LABELLED_SCHEMA)
    empty_model = train_language_model(empty_df, tokenizer_file(PIECE_VOCABULARY))
    result = identify_languages(make_documents_df(spark, ["some text"]), empty_model)
    assert collect_tuples(result, "lang_pred", "score") == [("und", 0)]
    assert identify_languages(empty_df, model).count() == 0
