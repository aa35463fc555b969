"""Tests for cleaning listings, using deliberately corrupted synthetic rows."""

import math

from linernotes.plans import ingest, profiles
from linernotes.schemas import LISTING_COLUMNS
from linernotes.sources.catalogue import read_tracks
from tests.helpers import make_records, collect_tuples, write_catalogue

GENRE_ROWS = [
    {"track_genre": name} for name in ("hip-hop", "trip-hop", "pop", "samba", "mamba")
]


def test_genre_correction_requires_unique_closest_match(spark, tmp_path):
    suggestions = {
        "": None,
        "Hip Hop": "hip-hop",
        "POP ": "pop",
        "hip-hopp": "hip-hop",
        "hp-hop": "hip-hop",
        "polka": None,
        "pup": None,
        "ramba": None,
        "sam-ba": "samba",
        "trip-hip": "trip-hop",
    }
    tracks = [{"track_genre": label} for label in [*suggestions, "pop", None]] * 2
    result = ingest.misspelt_genres(
        spark, write_catalogue(tmp_path, tracks=tracks, genres=GENRE_ROWS)
    )
    assert collect_tuples(result) == [
        (label, 2, genre) for label, genre in suggestions.items()
    ]


def test_cleaning_repairs_values_and_reports_repaired_columns(spark, tmp_path):
    columns = "artists album_name popularity tempo track_genre"
    tracks = make_records(
        columns,
        *[("Ana", "Hits", 100, 90.0, "pop")] * 2,
        ("Bo; ana;Ana;", "", 127, math.nan, "Pop"),
        (";", None, None, 0.0, "polka"),
    )
    rules = [{"column_name": "popularity", "min_value": 0.0, "max_value": 100.0}]
    data_dir = write_catalogue(
        tmp_path, tracks=tracks, genres=GENRE_ROWS, column_rules=rules
    )
    cleaned_df = ingest.clean_catalogue(spark, data_dir)
    assert collect_tuples(
        cleaned_df, "number", *columns.split(), "copy_count", "repaired_columns"
    ) == [
        (0, "Ana", "Hits", 100, 90.0, "pop", 2, []),
        (2, "Bo;Ana", None, None, None, "pop", 1, sorted(columns.split())),
        (3, None, None, None, 0.0, "polka", 1, ["artists"]),
    ]


def test_artist_names_are_trimmed_and_unicode_normalised(spark, tmp_path):
    credits = {
        "Bo": "Bo",
        " BO ": "Bo",
        "Cy ; ": "Cy",
        "Zoe\u0308": "Zoë",
        " Al": "Al",
        "Al": "Al",
    }
    tracks = [
        {"artists": credit, "popularity": n}
        for n, credit in enumerate([*credits, " Al"])
    ]
    cleaned_df = ingest.clean_catalogue(spark, write_catalogue(tmp_path, tracks=tracks))
    assert collect_tuples(cleaned_df, "number", "artists") == list(
        enumerate([*credits.values(), "Al"])
    )


def test_rows_are_deduplicated_after_repair(spark, tmp_path):
    rows = [("pop", "Al"), ("Pop", "Al"), ("pop", "Al;"), ("pop", "Bo")]
    tracks = make_records("track_genre artists", *rows)
    cleaned_df = ingest.clean_catalogue(
        spark, write_catalogue(tmp_path, tracks=tracks, genres=GENRE_ROWS)
    )
    assert collect_tuples(cleaned_df, "number", "copy_count", "repaired_columns") == [
        (0, 3, ["artists", "track_genre"]),
        (3, 1, []),
    ]


def test_cleaned_catalogue_has_no_duplicates_and_row_counts_reconcile(spark, catalogue):
    cleaned_df = ingest.clean_catalogue(spark, catalogue)
    assert cleaned_df.select(*LISTING_COLUMNS).distinct().count() == cleaned_df.count()
    assert (
        cleaned_df.groupBy().sum("copy_count").first()[0]
        == read_tracks(spark, catalogue).count()
    )
    assert cleaned_df.filter("artists RLIKE '(^|;) | (;|$)'").isEmpty()


def test_nan_counts_as_missing_but_empty_string_does_not(spark, tmp_path):
    tracks = make_records(
        "tempo album_name", (math.nan, ""), (None, "Hits"), (90.0, None)
    )
    patterns = profiles.missing_value_patterns(
        spark, write_catalogue(tmp_path, tracks=tracks)
    )
    actual = [
        (first_row_number, count, {"tempo", "album_name"}.intersection(missing_columns))
        for missing_columns, count, first_row_number in collect_tuples(patterns)
    ]
    assert sorted(actual) == [(0, 2, {"tempo"}), (2, 1, {"album_name"})]
