import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linernotes.llm.tables import SCHEMAS, read_table
from linernotes.sources.scratch import stage
from tests.helpers import collect_tuples
from tests.llm.corpus import prose, with_colliding_columns

# The low-quality documents, benchmark item and card number are synthetic test data.
BENCHMARK_ITEM = prose(900, 30)
CARD_NUMBER = "4111111111111111"
CLEAN_DOCS = {n: prose(n, 60 + n) for n in range(60)}
LOW_QUALITY_DOCS = {n: prose(n, 80).replace(" ", "$$$ ") for n in range(100, 130)}
DUPLICATE_DOCS = {200: CLEAN_DOCS[3], 201: CLEAN_DOCS[4].replace(". ", ".\n", 1)}
CONTAMINATED_DOCS = {300: f"{prose(300, 50)} {BENCHMARK_ITEM} {prose(301, 50)}"}
PII_DOCS = {400: f"{prose(400, 90)} {CARD_NUMBER} {prose(401, 90)}"}


def write_corpus(spark, data_dir, texts: dict) -> str:
    tables = {
        "documents": [(n, text, "xx", "web", len(text)) for n, text in texts.items()],
        "labels": [(n, int(n not in LOW_QUALITY_DOCS), 0) for n in texts],
        "benchmark": [(0, BENCHMARK_ITEM)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    texts = (
        CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | PII_DOCS
    )
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), texts)


def test_each_stage_processes_previous_stage_output(spark, corpus):
    long_text = prose(500, 200_000)
    edge_cases = [
        (None, CLEAN_DOCS[5]),
        (6, CLEAN_DOCS[6]),
        (500, long_text),
        (501, None),
        (502, ""),
    ]
    edge_cases = spark.createDataFrame(edge_cases, "doc_id long, text string")
    docs = read_table(spark, corpus, "documents").unionByName(
        edge_cases, allowMissingColumns=True
    )
    docs = with_colliding_columns(docs, "score", "pii_kinds", "component_id", "offset")
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    dropped_ids = {}
    for name, run_stage in cleaning_stages:
        output_df = stage(run_stage(spark, docs, corpus))
        assert output_df.dtypes == docs.dtypes
        input_ids, output_ids = (
            df.filter("text != ''").select("doc_id") for df in (docs, output_df)
        )
        dropped_ids[name], docs = [
            doc_id for (doc_id,) in collect_tuples(input_ids.exceptAll(output_ids))
        ], output_df
    assert dropped_ids == {
        "quality": list(LOW_QUALITY_DOCS),
        "near_duplicates": [6, *DUPLICATE_DOCS, None],
        "decontamination": list(CONTAMINATED_DOCS),
        "pii": [],
    }
    texts = dict(collect_tuples(docs.filter("text != ''"), "doc_id", "text"))
    pseudonymised_text = texts.pop(400)
    assert texts == CLEAN_DOCS | {500: long_text}
    assert CARD_NUMBER not in pseudonymised_text and len(pseudonymised_text) == len(
        PII_DOCS[400]
    )
    token_counts_df = (
        pack(spark, docs, corpus).groupBy("doc_id", "doc_tokens").agg(F.sum("length"))
    )
    fully_packed_ids = [
        (doc_id,)
        for doc_id, doc_tokens, packed_tokens in collect_tuples(token_counts_df, "*")
        if doc_tokens == packed_tokens
    ]
    assert fully_packed_ids == collect_tuples(docs, "doc_id")


def test_end_to_end_run_packs_retained_documents(spark, corpus):
    packed_ids = corpus_pipeline.run(spark, corpus).select("doc_id").distinct()
    assert collect_tuples(packed_ids) == [(n,) for n in CLEAN_DOCS | PII_DOCS]


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {})).count() == 0
