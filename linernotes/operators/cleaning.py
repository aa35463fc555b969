"""Clean listings: duplicate rows, misspelt genres, artist name variants and out-of-range values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.credits import (
    SEPARATOR,
    credited_artists,
    split_credit,
    name_key,
    normalize_name,
)
from linernotes.operators.artists import explode_artists
from linernotes.operators.skew import Lookup, join_lookup, build_hot_key_finders
from linernotes.operators.validation import get_range_limits
from linernotes.schemas import LISTING_COLUMNS, NUMERIC_COLUMNS
from linernotes.sources.scratch import checkpoint

# A shorter label that is one edit away from a genre is more likely another word than a typo.
_MIN_TYPO_LENGTH = 5


def _normalize_label(label_col: str) -> Column:
    """Lowercase a label and strip its non-alphanumeric characters."""
    return F.lower(F.regexp_replace(label_col, r"[^\p{L}\p{N}]", ""))


def _fuzzy_match_keys(text_col: str) -> Column:
    """Hash a string and its single-character deletions. Strings one edit apart share a hash."""
    positions = F.sequence(F.lit(1), F.length(text_col) + 1)
    keys = F.transform(
        positions, lambda pos: F.xxhash64(F.overlay(text_col, F.lit(""), pos, 1))
    )
    return F.array_distinct(keys)


def suggest_genre_corrections(listings: DataFrame, genres: DataFrame) -> DataFrame:
    """Return each label not in ``genres``, with its ``listing_count`` and a ``suggested_genre``.

    The suggestion is the known genre with the same normalised label or, failing that, the one at
    edit distance 1. It is null if there is no match, or if several are equally close.
    """
    known_genres = genres.select(
        F.col("track_genre").alias("known_genre"),
        _normalize_label("track_genre").alias("known_letters"),
    ).withColumn("edit_key", F.explode(_fuzzy_match_keys("known_letters")))
    unknown_genres = checkpoint(
        listings.filter(F.isnotnull("track_genre"))
        .groupBy("track_genre")
        .agg(F.count("*").alias("listing_count"))
        .join(genres, "track_genre", "anti")
        .withColumn("letters", _normalize_label("track_genre"))
        .withColumn("edit_key", F.explode(_fuzzy_match_keys("letters")))
    )
    edit_distance = F.levenshtein("letters", "known_letters")
    length = F.length("letters")
    exact_match = F.when((edit_distance == 0) & (length > 0), F.col("known_genre"))
    fuzzy_match = F.when(
        (edit_distance == 1) & (length >= _MIN_TYPO_LENGTH), F.col("known_genre")
    )

    def get_unique_match(candidate: Column) -> Column:
        return F.when(F.min(candidate) == F.max(candidate), F.min(candidate))

    suggestion = F.when(
        F.count(exact_match) > 0, get_unique_match(exact_match)
    ).otherwise(get_unique_match(fuzzy_match))
    return (
        join_lookup(unknown_genres, known_genres, ["edit_key"])
        .groupBy("track_genre", "listing_count")
        .agg(suggestion.alias("suggested_genre"))
    )


def _build_name_corrections(credit_counts: DataFrame) -> DataFrame:
    """Map each non-canonical ``artist`` in ``credit_counts`` to its ``preferred_spelling``.

    The preferred spelling is the most frequent one after trimming and Unicode normalisation. Ties
    go to the one that most often appears already normalised, then to the one that sorts first.
    """
    spellings = checkpoint(
        explode_artists(credit_counts)
        .groupBy("artist")
        .agg(F.sum("count").alias("count"))
        .withColumns({"tidy": normalize_name("artist"), "name_key": name_key("artist")})
    )
    preferred = (
        spellings.groupBy("name_key", "tidy")
        .agg(
            F.expr(
                "struct(-sum(count), -sum(if(artist = tidy, count, 0)), tidy) AS rank"
            )
        )
        .groupBy("name_key")
        .agg(F.min_by("tidy", "rank").alias("preferred_spelling"))
    )
    corrections = join_lookup(spellings, preferred, ["name_key"]).filter(
        "artist != preferred_spelling"
    )
    return corrections.select("artist", "preferred_spelling")


def _build_credit_corrections(listings: DataFrame) -> DataFrame:
    """Map each credit with a non-canonical artist name to its corrected ``respelt_credit``."""
    credit_counts = checkpoint(listings.groupBy("artists").count())
    replacements = F.map_from_entries(
        F.collect_set(F.struct("artist", "preferred_spelling"))
    )
    corrected_names = F.transform(
        split_credit("artists"),
        lambda name: F.coalesce(F.try_element_at("replacements", name), name),
    )
    return (
        join_lookup(
            explode_artists(credit_counts),
            _build_name_corrections(credit_counts),
            ["artist"],
            "inner",
        )
        .groupBy("artists")
        .agg(replacements.alias("replacements"))
        .select(
            "artists", F.array_join(corrected_names, SEPARATOR).alias("respelt_credit")
        )
    )


def _null_if_out_of_range(
    name: str, min_value: float | None, max_value: float | None
) -> Column:
    """Replace NaN and out-of-range values in the named column with null."""
    value = F.col(name)
    is_valid = ~F.isnan(value)
    if min_value is not None:
        is_valid &= value >= min_value
    if max_value is not None:
        is_valid &= value <= max_value
    return F.when(is_valid, value)


def clean_listings(
    listings: DataFrame,
    genres: DataFrame,
    rules: DataFrame,
    genre_stats: DataFrame | None = None,
) -> DataFrame:
    """Clean and deduplicate listings, recording the modified columns in ``repaired_columns``.

    Genres and artists get their canonical, trimmed spelling, and artists are deduplicated within
    each credit. Empty titles and credits, NaN and numbers outside their documented range become
    null. Rows that then differ only in ``number`` are deduplicated to the first, with their
    ``copy_count`` and the columns repaired in any of them. Pass a per-genre summary as
    ``genre_stats`` to avoid scanning the listings for the labels in use.
    """
    label_source = listings if genre_stats is None else genre_stats
    genre_corrections = suggest_genre_corrections(label_source, genres).select(
        "track_genre", "suggested_genre"
    )
    credit = F.array_join(
        credited_artists(F.coalesce("respelt_credit", "artists")), SEPARATOR
    )
    repair_exprs = {
        "artists": F.nullif(credit, F.lit("")),
        "album_name": F.nullif("album_name", F.lit("")),
        "track_name": F.nullif("track_name", F.lit("")),
        "track_genre": F.coalesce("suggested_genre", "track_genre"),
    }
    limits = {
        name: bounds
        for name, *bounds in get_range_limits(rules, NUMERIC_COLUMNS).collect()
    }
    for name in NUMERIC_COLUMNS:
        repair_exprs[name] = _null_if_out_of_range(
            name, *limits.get(name, (None, None))
        )

    hot_genres, hot_credits = build_hot_key_finders(
        listings, ["track_genre"], ["artists"]
    )
    with_suggested_genre = Lookup(genre_corrections, ["track_genre"]).attach_to(
        listings, hot=hot_genres
    )
    credit_corrections = Lookup(_build_credit_corrections(listings), ["artists"])
    repaired_cols = [
        F.when(F.bool_or(~repair_exprs[name].eqNullSafe(F.col(name))), name)
        for name in sorted(repair_exprs)
    ]
    return (
        credit_corrections.attach_to(with_suggested_genre, hot=hot_credits)
        .groupBy(
            *[
                repair_exprs.get(name, F.col(name)).alias(name)
                for name in LISTING_COLUMNS
            ]
        )
        .agg(
            F.min("number").alias("number"),
            F.count("*").alias("copy_count"),
            F.array_compact(F.array(*repaired_cols)).alias("repaired_columns"),
        )
        .select("number", *LISTING_COLUMNS, "copy_count", "repaired_columns")
    )
