import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from linernotes.llm import jobs
from linernotes.llm.sharding import assign_shards, stored_size, write_shards
from tests.helpers import assert_same_rows, settings, collect_tuples
from tests.llm.corpus import (
    run_reference_sql,
    make_documents_df,
    prose,
    table,
    with_colliding_columns,
)


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def shard_documents(docs, num_shards: int):
    return assign_shards(docs, num_shards, stored_size("text"), ["doc_id"])


def test_sample_shards_match_global_running_total(spark, sample):
    result = jobs.shard_documents(spark, sample)
    expected = run_reference_sql(jobs.shard_documents, sample, "documents")
    assert_same_rows(result.select(*expected.schema.names).toArrow(), expected)
    assert collect_tuples(
        result, "doc_id", "text_crc32", "law", "grown_shard"
    ) == sorted(
        (row["doc_id"], zlib.crc32(row["text"].encode()), "bytes", None)
        for row in table(sample, "documents")
    )


def test_shards_are_balanced_with_ties_nulls_and_skewed_keys(spark):
    rows = (
        [(n, prose(n, n % 9)) for n in range(200)]
        + [(50, "é" * 9)] * 150
        + [(None, None)] * 90
    )
    docs = with_colliding_columns(make_documents_df(spark, rows), "shard", "slot")
    result = shard_documents(docs, 7)
    assert result.columns == docs.columns
    assert collect_tuples(result.drop("shard", "slot")) == collect_tuples(
        docs.drop("shard", "slot")
    )
    assignments = collect_tuples(
        result, "shard", "slot", F.nvl("doc_id", F.lit(-1)), stored_size("text")
    )
    sizes_by_shard = defaultdict(list)
    for shard, slot, _, size in assignments:
        assert slot == len(sizes_by_shard[shard])
        sizes_by_shard[shard].append(size)
    *_, doc_ids, doc_sizes = zip(*assignments)
    assert list(sizes_by_shard) == list(range(7)) and list(doc_ids) == sorted(doc_ids)
    assert all(
        abs(sum(sizes) - sum(doc_sizes) / 7) < max(doc_sizes)
        for sizes in sizes_by_shard.values()
    )


def test_document_larger_than_shard_is_not_split(spark):
    result = shard_documents(make_documents_df(spark, ["", "x" * 3_000_000, None]), 16)
    assert collect_tuples(result, "doc_id", "shard", "slot") == [
        (0, 0, 0),
        (1, 8, 0),
        (2, 15, 0),
    ]


def test_empty_input_produces_no_shards(spark):
    assert shard_documents(make_documents_df(spark, []), 4).count() == 0


def test_shards_write_read_round_trip(spark, tmp_path):
    result = shard_documents(
        make_documents_df(spark, [prose(n, 20) for n in range(40)]), 4
    )
    write_shards(result, str(tmp_path / "shards"))
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 4
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "shards")), *result.columns
    ) == collect_tuples(result)
