"""Tests for scalability: join skew handling, column pruning and shuffle counts."""

import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from linernotes import reports
from linernotes.models import encoding
from linernotes.operators import cleaning, distributions, moments, profiles
from linernotes.operators.pairs import explode_pairs
from linernotes.operators.reshape import with_row_number
from linernotes.operators.skew import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    join_lookup,
    detect_hot_keys,
)
from linernotes.plans import genres
from linernotes.sources.catalogue import read_column_rules, read_genres, read_tracks
from tests.helpers import make_listings_df, settings, collect_tuples

ROW_COUNT = 240_000


@pytest.fixture
def uncoalesced(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 1000) END AS key"
    return spark.range(0, ROW_COUNT, 1, 64).selectExpr("id", key_expr)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_detect_hot_keys_returns_only_skewed_keys(skewed):
    assert list(detect_hot_keys(skewed, ["key"]).values()) == [22, 22]
    assert (
        detect_hot_keys(skewed, ["id"])
        == detect_hot_keys(skewed.where("id < 0"), ["key"])
        == {}
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(skewed, no_broadcast, how):
    lookup = skewed.where("key >= '5'").groupBy("key").count()
    assert collect_tuples(join_lookup(skewed, lookup, ["key"], how)) == collect_tuples(
        skewed.join(lookup, "key", how)
    )


def test_hot_keys_are_salted_when_lookup_is_too_large_to_broadcast(
    skewed, no_broadcast, uncoalesced, plan_of
):
    joined = join_lookup(
        skewed, skewed.groupBy("key").agg(F.avg("id").alias("mean")), ["key"]
    )
    partition_sizes = joined.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.sum("mean")
    )
    assert "Broadcast" not in plan_of(joined)
    assert max(size for _, size, _ in collect_tuples(partition_sizes)) < ROW_COUNT / 4


def test_small_lookup_is_broadcast_to_avoid_shuffle(skewed, plan_of):
    plan = plan_of(join_lookup(skewed, skewed.groupBy("key").count(), ["key"]))
    assert (
        count_plan_operators(plan, "BroadcastHashJoin"),
        count_plan_operators(plan, "Exchange"),
    ) == (1, 0)


def encode_names(tracks, sample):
    labelled = read_tracks(tracks.sparkSession, sample).selectExpr(
        "*", "1d label", "0 fold"
    )
    totals = encoding.aggregate_all_folds(encoding.compute_fold_stats(labelled))
    return encoding.add_target_encodings(tracks, totals, 1.0)


def clean(tracks, sample):
    spark = tracks.sparkSession
    return cleaning.clean_listings(
        tracks, read_genres(spark, sample), read_column_rules(spark, sample)
    )


@pytest.mark.parametrize(
    ("job", "passes"),
    [
        (lambda tracks, _: reports.breakthrough_tracks(tracks), 4),
        (clean, 4),
        (encode_names, 2),
    ],
)
def test_large_joins_in_a_job_share_one_hot_key_detection_pass(
    spark, sample, no_broadcast, job, passes
):
    tracks = read_tracks(spark, sample)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    job(tracks.mapInArrow(count_rows, tracks.schema), sample).write.format("noop").mode(
        "append"
    ).save()
    assert rows_read.value == passes * tracks.count()


def test_large_set_is_exploded_once_across_multiple_partitions(spark, uncoalesced):
    sets = spark.range(0, 100, 1, 4).selectExpr(
        "shuffle(sequence(1, 640)) AS members", "1 AS n"
    )
    pairs = explode_pairs(sets, "members", ("a", "b"), ["n"])
    expected = [(*pair, 100) for pair in itertools.combinations(range(1, 641), 2)]
    assert (
        sorted(zip(*pairs.select("a", "b", "n").toArrow().to_pydict().values()))
        == expected
    )
    partition_sizes = collect_tuples(pairs.groupBy(F.spark_partition_id()).count())
    assert max(size for _, size in partition_sizes) < len(expected) / 2


def test_numeric_profile_is_numerically_stable_across_partitions(spark):
    df = spark.range(0, 3001, 1, 13).selectExpr(
        "1e6 + id AS a", "if(id = 7, 1d, null) AS b"
    )
    profile = profiles.compute_numeric_profile(df, df.columns)
    assert collect_tuples(profile, "column_name", "null_count", "mean", "stddev") == [
        ("a", 0, 1_001_500, pytest.approx(np.arange(3001).std(ddof=1), rel=1e-12)),
        ("b", 3000, 1, None),
    ]


def test_large_ranking_excludes_lineups_without_a_rated_member(spark, no_broadcast):
    credits = ["X;Y"] * 5 + ["A;B"] * 3 + ["D;A", "C;A", "E;A", "F;A", "A"]
    df = make_listings_df(
        spark, [{"artists": credit, "popularity": 1} for credit in credits]
    )
    ranking = reports.top_collaborations(df, k=2).collect()
    assert [(row.artists, row["count"]) for row in ranking] == [("A;B", 3), ("A;C", 1)]


def test_large_lookup_is_filtered_to_keys_of_small_batch(spark):
    with settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        lookup = Lookup(spark.range(1000), ["id"])
        filtered_lookup = lookup.narrowed_to(spark.range(998, 1003))
    assert (lookup.is_small, filtered_lookup.is_small) == (False, True)
    assert collect_tuples(filtered_lookup.df) == [(998,), (999,)]


def test_rows_are_numbered_across_partitions(spark, uncoalesced):
    ranked = with_row_number(spark.range(5000), [F.desc("id")], "position")
    assert collect_tuples(ranked) == [(n, 5000 - n) for n in range(5000)]


def test_moments_are_numerically_stable_across_partitions(spark):
    df = spark.range(0, 3001, 1, 13).selectExpr(
        "1e9 + id % 7 AS a",
        "if(id % 5 = 0, null, id % 7 + id / 1000) AS b",
        "0.1d AS constant",
    )
    expected = df.toPandas().assign(a=lambda pdf: pdf.a - 1e9).corr().a.b
    assert collect_tuples(moments.compute_correlation_matrix(df, df.columns)) == [
        ("a", "b", 2400, pytest.approx(expected, abs=1e-8)),
        ("a", "constant", 3001, None),
        ("b", "constant", 2400, None),
    ]


def test_order_statistics_are_exact_when_all_values_share_a_bucket(spark):
    def make_random_df(seed, shift):
        return spark.range(0, 2000, 1, 5).select(
            (1000 + shift + F.rand(seed)).alias("x")
        )

    baseline_df = make_random_df(1, 0.0)
    feed_df = make_random_df(2, 0.03)
    a, b = (np.sort(df.toPandas().x) for df in (baseline_df, feed_df))
    quartiles = (
        distributions.compute_column_quartiles(baseline_df, ["x"])
        .select("q1", "median", "q3")
        .first()
    )
    assert list(quartiles) == pytest.approx(
        np.quantile(a, [0.25, 0.5, 0.75]), rel=1e-14
    )
    cumulative_diffs = a.searchsorted(np.r_[a, b], "right") - b.searchsorted(
        np.r_[a, b], "right"
    )
    distance = (
        distributions.compare_distributions(baseline_df, feed_df, ["x"])
        .first()
        .ks_distance
    )
    assert distance == pytest.approx(np.abs(cumulative_diffs).max() / 2000)


@pytest.mark.parametrize(
    ("report", "columns"),
    [
        (reports.tempo_sweet_spot, {"track_genre", "tempo", "popularity"}),
        (reports.explicit_effect_by_genre, {"track_genre", "explicit", "popularity"}),
        (reports.valence_by_popularity_bin, {"valence", "explicit", "popularity"}),
    ],
)
def test_grouped_report_scans_once_and_prunes_columns(
    spark, sample, plan_of, report, columns
):
    plan = plan_of(report(read_tracks(spark, sample)))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == columns
    assert plan.count("hashpartitioning") == 1 and "Join" not in plan


def test_top_k_per_genre_applies_partial_limit_before_shuffle(spark, sample, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        genres.longest_danceable_by_genre(spark, sample)
    )
