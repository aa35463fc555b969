import zlib

import numpy as np
import pyarrow as pa
import pytest

from linernotes.llm import jobs
from linernotes.llm.additive import AdditiveModel, fit_additive_model
from linernotes.llm.quality import drop_low_quality, quality_score, train_quality_model
from linernotes.llm.tables import read_table
from linernotes.llm.text_features import FEATURES, extract_text_features
from tests.helpers import collect_tuples
from tests.llm.corpus import make_documents_df, prose, table, with_colliding_columns

LABELS_SCHEMA = "doc_id long, quality int"


def make_corrupted_text(seed: int) -> str:
    """Return deliberately corrupted text to use as a low-quality example."""
    return prose(seed, 40).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents_df(
        spark,
        [
            make_corrupted_text(n) if n % 3 == 0 else prose(n, 40 + n)
            for n in range(120)
        ],
    )
    labels = [(n, int(n % 3 > 0)) for n in range(120)] + [
        (None, 1),
        (5, None),
        (7, 1),
        (999, 0),
    ]
    return train_quality_model(
        with_colliding_columns(docs), spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def test_held_out_accuracy_meets_threshold(spark, sample):
    true_labels = {row["doc_id"]: row["quality"] for row in table(sample, "labels")}
    rows = jobs.score_quality(spark, sample).collect()
    assert len(rows) == len(table(sample, "documents"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in eval_rows]) >= 0.95
    )


def test_held_out_labels_are_excluded_from_training(spark, sample, tmp_path):
    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels = read_table(spark, sample, "labels").selectExpr(
        "doc_id", flipped_label_expr
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = read_table(spark, sample, "documents")
    serialised_models = [
        jobs.fit_quality_model(docs, data_dir).to_json()
        for data_dir in (sample, str(tmp_path))
    ]
    assert serialised_models[0] == serialised_models[1]


def test_pairwise_term_learns_interaction_that_main_effects_miss():
    features = np.random.default_rng(0).random((4000, 4))
    labels = ((features[:, 1] > 0.5) != (features[:, 3] > 0.5)).astype(int)
    main_effects_model, pairwise_model = (
        fit_additive_model(features[:3000], labels[:3000], num_pairs)
        for num_pairs in (0, 1)
    )
    assert (
        np.mean(
            (main_effects_model.probability(features[3000:]) > 0.5) == labels[3000:]
        )
        < 0.6
    )
    assert (
        np.mean((pairwise_model.probability(features[3000:]) > 0.5) == labels[3000:])
        > 0.95
    )
    assert pairwise_model.terms[-1].features == [1, 3]
    loaded_model = AdditiveModel.from_json(pairwise_model.to_json())
    assert (
        loaded_model.probability(features) == pairwise_model.probability(features)
    ).all()


def test_batch_features_match_per_text_features():
    texts = ["ab ab ab Ça\nx 42\nx 42", None, "", " \n", prose(1, 500), "ab"]
    batch_features = extract_text_features(pa.array(texts))
    per_text_features = np.vstack(
        [extract_text_features(pa.array([text], pa.string())) for text in texts]
    )
    assert (batch_features == per_text_features).all() and not batch_features[1:3].any()
    first_row = dict(zip(FEATURES, batch_features[0]))
    expected = {
        "word_count": 8,
        "capital_share": 1 / 21,
        "digit_share": 4 / 21,
        "top_word_share": 3 / 8,
        "stutter_share": 2 / 8,
        "repeated_pair_share": 2 / 8,
        "repeated_line_share": 1 / 3,
    }
    assert {name: first_row[name] for name in expected} == pytest.approx(expected)


def test_scores_edge_cases_and_long_texts_without_truncation(spark, model):
    texts = [
        None,
        "",
        prose(500, 60),
        prose(500, 60),
        prose(500, 200) + make_corrupted_text(1) * 20_000,
    ]
    scored_df = make_documents_df(spark, texts).select(
        "doc_id", quality_score(model, "text")
    )
    null_score, empty_score, clean_score, duplicate_score, corrupted_score = (
        score for _, score in collect_tuples(scored_df, "*")
    )
    assert null_score == empty_score and 0 <= null_score <= 1
    assert clean_score == duplicate_score > 0.7 and corrupted_score < 0.3


def test_filter_preserves_duplicates_null_ids_and_extra_columns(spark, model):
    clean_text = prose(501, 80)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, make_corrupted_text(502)),
    ]
    docs = with_colliding_columns(make_documents_df(spark, rows), "score")
    assert collect_tuples(drop_low_quality(docs, model)) == collect_tuples(
        docs.filter(docs.text == clean_text)
    )
    assert drop_low_quality(make_documents_df(spark, []), model).count() == 0


def test_score_is_one_half_without_training_labels(spark):
    docs = make_documents_df(spark, ["some text"])
    empty_model = train_quality_model(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert docs.select(quality_score(empty_model, "text")).first()[0] == 0.5


def test_training_sample_respects_max_rows_with_duplicate_ids(spark):
    docs = make_documents_df(spark, [(n % 20, prose(n, 9)) for n in range(100)])
    labels = spark.createDataFrame([(n, 1) for n in range(20)], LABELS_SCHEMA)
    assert train_quality_model(docs, labels, max_rows=7).intercept == pytest.approx(
        np.log(8)
    )
