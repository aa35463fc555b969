"""Edge case tests for the eight reports, using inputs small enough to verify by hand."""

import math

import pytest
from pyspark.sql import functions as F

from linernotes import reports
from linernotes.functions.numeric import effect_label
from linernotes.operators import bands, groups, lineups
from linernotes.operators.breakthroughs import HitRule
from tests.helpers import make_listings_df, make_records, settings, collect_tuples


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def table(request, spark):
    """Yield a factory that builds a listings DataFrame from tuples, with ANSI mode on and off."""
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield lambda columns, *rows: make_listings_df(
            spark, make_records(columns, *rows)
        )


def test_collaborations_ignore_credit_order_and_members_without_solo_tracks(table):
    df = table(
        "artists popularity",
        *[("B;A", 30), ("A;B", 50), ("A;B", None), ("A", 20), ("B", 10), ("B", 30)],
        *[("C;B", 5), ("C", None), ("A;A", 1), (None, 99)],
        *[("X;Y", 90)] * 9,
    )
    assert [tuple(row) for row in reports.top_collaborations(df, k=3).collect()] == [
        ("A;B", "A", 3, 40.0, 20.0, 20.0),
        ("A;A", "A", 1, 1.0, 20.0, -19.0),
        ("B;C", "B", 1, 5.0, 20.0, -15.0),
    ]


def test_separator_is_treated_as_literal(table):
    df = table("artists", ("b|a",), ("a|b",), ("a;b",))
    assert collect_tuples(lineups.map_credits_to_lineups(df, separator="|")) == [
        ("a;b", "a;b", 1, 1, 1),
        ("a|b", "a|b", 2, 1, 2),
        ("b|a", "a|b", 2, 1, 2),
    ]


def test_breakthrough_thresholds_are_exclusive(table):
    df = table(
        "album_name track_id popularity",
        *[("at 80", "a", 80), ("at 80", "b", 0)],
        *[("mean 50", "c", 100), ("mean 50", "d", 0)],
        *[("weak", "e", 81), ("weak", "f", 18)],
        *[(None, "g", 99), (None, "h", 0)],
    )
    assert collect_tuples(reports.breakthrough_tracks(df), "track_id") == [("e",)]
    relaxed_df = reports.breakthrough_tracks(df, HitRule(above=79, below=51))
    assert collect_tuples(relaxed_df, "track_id") == [("a",), ("c",), ("e",)]


def test_breakthrough_track_is_excluded_from_every_album_baseline(table):
    df = table(
        "album_name track_id popularity energy",
        *[("one", "x", 90, 1.0), ("one", "y", 0, 0.0), ("one", "filler", 0, 0.25)],
        *[("two", "y", 90, 0.5), ("two", "x", 0, 0.75)],
    )
    columns = ("track_id", "album_name", "avg_album_energy", "energy_diff")
    assert collect_tuples(reports.breakthrough_tracks(df), *columns) == [
        ("x", "one", 0.25, 0.75),
        ("y", "two", None, None),
    ]


def test_mid_tempo_range_includes_both_bounds(table):
    tempos = [99.9, 100.0, 120.0, 120.1, None, math.nan]
    df = table(
        "track_genre tempo popularity",
        *[("pop", tempo, 10 * n) for n, tempo in enumerate(tempos)],
        *[(None, 90.0, 99), ("folk", 90.0, 1)],
    )
    assert [tuple(row) for row in reports.tempo_sweet_spot(df, k=2).collect()] == [
        ("pop", "high", 25.0, 3, 40.0),
        ("pop", "low", 25.0, 1, 0.0),
        ("pop", "mid", 25.0, 2, 15.0),
    ]


def test_explicit_effect_requires_both_flag_values_and_non_null_genre(table):
    df = table(
        "track_genre explicit popularity",
        *[("both", False, 30), ("both", True, 10), ("both", None, 99)],
        *[("clean", False, 1), ("clean", False, 3), ("unflagged", None, 1)],
        *[("level", False, 5), ("level", True, 5), (None, False, 1), (None, True, 9)],
    )
    assert [tuple(row) for row in reports.explicit_effect_by_genre(df).collect()] == [
        (None, 1, 1.0, 1, 9.0, None, 8.0, "neutral"),
        ("both", 1, 30.0, 1, 10.0, -1.0, -20.0, "strong_negative"),
        ("clean", 2, 2.0, None, None, None, None, "neutral"),
        ("level", 1, 5.0, 1, 5.0, None, 0.0, "neutral"),
        ("unflagged", None, None, None, None, None, None, "neutral"),
    ]


def test_effect_label_boundaries(spark):
    expected = [
        (-0.25, "strong_negative"),
        (-0.249, "weak_negative"),
        (-0.051, "weak_negative"),
        (-0.05, "neutral"),
        (0.049, "neutral"),
        (0.05, "weak_positive"),
        (0.249, "weak_positive"),
        (0.25, "strong_positive"),
        (math.nan, "neutral"),
        (None, "neutral"),
    ]
    df = spark.createDataFrame(expected, "correlation double, label string")
    assert (
        df.filter(~effect_label(df.correlation).eqNullSafe(F.col("label"))).collect()
        == []
    )


def test_longest_danceable_compares_with_the_whole_genre(table):
    df = table(
        "track_genre danceability duration_ms popularity",
        *[("pop", 0.8, 90_030, 10), ("pop", 0.79, 999_999, 0), ("pop", 0.9, None, 0)],
        *[("solo", 0.9, 120_000, 7), (None, 0.9, 60_000, 7)],
    )
    result_df = reports.longest_danceable_tracks(df).drop(
        "track_name", "track_genre", "danceability"
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (3, 2.0, 7, 7.0, 0.0, False),
        (0, 1.501, 10, 3.333, 10 - 10 / 3, True),
        (4, 1.0, 7, None, None, None),
        (2, None, 0, 3.333, -10 / 3, False),
    ]


def test_popularity_bins_truncate_toward_zero(table):
    df = table(
        "popularity explicit valence",
        *[
            (-5, True, 0.75),
            (9, False, 0.5),
            (9, False, None),
            (100, True, 1.0),
            (None, None, 0.0),
        ],
    )
    assert [tuple(row) for row in reports.valence_by_popularity_bin(df).collect()] == [
        (None, None, None, None, None, None),
        (0, 2, 0.5, 1, 0.75, 0.25),
        (100, None, None, 1, 1.0, None),
    ]


def test_consistent_artists_excludes_stddev_of_exactly_two(table):
    near_int_max = 2**31 - 3
    df = table(
        "artists popularity track_genre",
        *[("limit", value, "pop") for value in (51, 53, 55)],
        *[("huge", near_int_max + offset, None) for offset in range(3)],
        *[
            ("steady", 7, "pop"),
            ("steady", 7, "folk"),
            ("steady", 7, "pop"),
            ("steady", 0, "jazz"),
        ],
        *[("few", 7, "pop"), ("few", 7, "pop"), ("few", None, "pop")],
    )
    assert [tuple(row) for row in reports.consistent_artists(df).collect()] == [
        ("steady", 7.0, 0.0, 3, ["folk", "pop"], 2),
        ("huge", near_int_max + 1, 1.0, 3, [], 0),
    ]
    assert reports.consistent_artists(df, max_deviation=2.01).count() == 3


@pytest.mark.parametrize(
    ("talk_popularity", "conclusion"),
    [
        (0, "instrumental_higher"),
        (20, "equal"),
        (21, "vocal_higher"),
        (None, "not_enough_data"),
    ],
)
def test_genre_families_weight_each_genre_equally(table, talk_popularity, conclusion):
    df = table(
        "track_genre acousticness instrumentalness speechiness popularity",
        *[("folk", 0.9, 0.0, 0.1, 10)] * 5,
        *[("drone", 0.9, 0.9, 0.1, 30), ("talk", 0.1, None, 0.7, talk_popularity)],
    )
    instrumental, vocal = collect_tuples(reports.instrumental_vs_vocal_genres(df))
    assert instrumental == (
        "instrumental_genres",
        2,
        ["drone", "folk"],
        20.0,
        conclusion,
    )
    assert vocal[3:] == (talk_popularity, conclusion)
    assert reports.instrumental_vs_vocal_genres(
        df, require_both=True
    ).first().genres == ["drone"]


def test_anova_requires_two_bands_and_within_band_variance(table):
    df = table(
        "track_genre tempo popularity",
        *[("real", 90.0, 1), ("real", 90.0, 3), ("real", 130.0, 7), ("real", 130.0, 9)],
        *[
            ("one band", 90.0, 1),
            ("one band", 90.0, 3),
            ("tied", 110.0, 5),
            ("tied", 130.0, 5),
        ],
    )
    anova_df = bands.compute_band_significance(df, "track_genre", "tempo", "popularity")
    assert collect_tuples(anova_df, *anova_df.columns[:8]) == [
        ("one band", 2, "low", None, 0.0, 0, 1, None),
        ("real", 4, "high", 18.0, 0.9, 1, 2, "low"),
        ("tied", 2, "mid", None, None, 1, 0, "high"),
    ]
    # With two degrees of freedom, the two-sided p-value is 1 - t / sqrt(2 + t ** 2).
    p_value = pytest.approx(1 - (18 / 20) ** 0.5, abs=1e-9)
    assert collect_tuples(
        anova_df, "track_genre", "p_value", "lead_p_value", "is_significant"
    ) == [
        ("one band", None, None, False),
        ("real", p_value, p_value, False),
        ("tied", None, None, False),
    ]


def test_best_band_is_significant_only_if_it_exceeds_both_others(table):
    lifts_by_genre = {
        "flat": (0, 0, 0),
        "planted": (0, 10, 0),
        "shared lead": (10, 10, 0),
    }
    df = table(
        "track_genre tempo popularity",
        *[
            (genre, tempo, 40 + lift + noise)
            for genre, band_lifts in lifts_by_genre.items()
            for tempo, lift in zip((90.0, 110.0, 130.0), band_lifts)
            for noise in (-2, 0, 2)
        ],
    )
    anova_df = bands.compute_band_significance(df, "track_genre", "tempo", "popularity")
    # F is 100 / 4 with 2 and 6 degrees of freedom, so the p-value is (1 + 2 * F / 6) ** -3.
    p_value = pytest.approx((1 + 25 / 3) ** -3, abs=1e-9)
    assert collect_tuples(
        anova_df, "track_genre", "p_value", "lead", "is_significant"
    ) == [
        ("flat", 1, 0, False),
        ("planted", p_value, 10, True),
        ("shared lead", p_value, 0, False),
    ]


def test_group_mean_gaps_are_independent_of_group_mix(table):
    df = table(
        "track_genre mode popularity",
        *[
            ("pop", 1, 80),
            ("pop", 1, 80),
            ("pop", 0, 80),
            ("folk", 0, 10),
            (None, 0, 99),
        ],
    )
    gaps = groups.compute_group_mean_gaps(
        df, F.lit(True), F.col("mode"), "track_genre", "popularity"
    )
    assert collect_tuples(gaps) == [(0, 2, 45.0, 0.0, 0.0), (1, 2, 80.0, 0.0, 0.0)]
