import io
import math
import random

import numpy as np
import pytest

from linernotes.llm import jobs
from linernotes.llm.search import (
    Page,
    build_approximation_file,
    to_fixed_point,
    search_approximation_file,
)
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import run_reference_sql, with_colliding_columns


def create_vectors_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, vector array<long>")


def brute_force_top_k(vectors: dict, query_ids, k: int) -> list[tuple]:
    def clamped_dot_product(a: int, b: int) -> int:
        return max(
            -(2**63), min(2**63 - 1, sum(x * y for x, y in zip(vectors[a], vectors[b])))
        )

    return [
        (query_id, rank, vec_id, -negated_score)
        for query_id in query_ids
        for rank, (negated_score, vec_id) in enumerate(
            sorted(
                (-clamped_dot_product(query_id, vec_id), vec_id)
                for vec_id in vectors
                if vec_id != query_id
            )[:k],
            1,
        )
    ]


def test_sample_neighbours_match_brute_force(spark, sample):
    expected = run_reference_sql(jobs.nearest_embeddings, sample, "embeddings")
    assert_same_rows(jobs.nearest_embeddings(spark, sample).toArrow(), expected)


@pytest.mark.parametrize(
    ("largest", "cell_bits"), [(2, 1), (100, 4), (2**30, 6), (2**62, 8)]
)
def test_search_across_pages_and_blocks_matches_brute_force(spark, largest, cell_bits):
    rng = random.Random(largest)
    lengths = rng.choices([0, 3, 6], weights=[1, 1, 10], k=200)
    vectors = dict(
        enumerate([rng.randint(-largest, largest) for _ in range(n)] for n in lengths)
    )
    vectors |= dict.fromkeys(range(200, 300), [largest, 1, 0, -1, 0, 1])
    vectors_df = with_colliding_columns(
        create_vectors_df(spark, vectors.items()), "page", "group", "score"
    )
    pages = build_approximation_file(vectors_df, cell_bits, page_rows=64)
    result = search_approximation_file(
        pages, vectors_df.filter("vec_id % 7 = 0"), 5, block_rows=16
    )
    assert collect_tuples(result) == brute_force_top_k(vectors, range(0, 300, 7), 5)


def test_search_prunes_most_exact_vector_reads(spark):
    matrix = np.random.default_rng(1).normal(0, 32, (3000, 32)).astype(np.int64)
    page_row = build_approximation_file(
        create_vectors_df(spark, enumerate(matrix.tolist()))
    ).first()
    page = Page(**{name: np.load(io.BytesIO(page_row[name])) for name in Page.ARRAYS})
    page.search(np.arange(50), matrix[:50], 5)
    assert 5 * 50 <= page.exact_reads < 0.05 * 3000 * 50


def test_search_skips_invalid_rows_and_deduplicates_ids(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 0.5]),
        (1, [0.5, 0.5]),
        (1, [0.75, 0.0]),
        (2, None),
    ]
    rows += [
        (3, [1.0, None]),
        (4, [math.nan, 1.0]),
        (5, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    float_df = spark.createDataFrame(rows, "vec_id long, vector array<float>")
    fixed_point_df = float_df.withColumn("vector", to_fixed_point("vector", 256))
    result = search_approximation_file(
        build_approximation_file(fixed_point_df), fixed_point_df, 5
    )
    assert collect_tuples(result) == [(0, 1, 1, 255 * 128), (1, 1, 0, 255 * 128)]


@pytest.mark.parametrize(("stored", "asked"), [(0, 1), (1, 0), (1, 1)])
def test_empty_input_or_self_match_produces_no_neighbours(spark, stored, asked):
    pages = build_approximation_file(create_vectors_df(spark, [(0, [1])] * stored))
    assert (
        search_approximation_file(
            pages, create_vectors_df(spark, [(0, [1])] * asked), 5
        ).count()
        == 0
    )
