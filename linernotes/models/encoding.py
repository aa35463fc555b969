"""Target encoding: represent a genre, artist or release by the mean ``label`` of its listings.

The label statistics stay in a DataFrame, so the encoding scales to any number of categories.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linernotes.functions.credits import lead_artist
from linernotes.operators.skew import Lookup, build_hot_key_finders

# Columns added by ``add_target_encodings``, from the coarsest grouping to the finest.
TARGET_ENCODING_COLUMNS = ("genre_mean", "artist_mean", "release_mean")

_NUM_FOLDS = 5

# Smoothing strength: a group with this many listings weights its own mean and its prior equally.
_PRIOR_WEIGHT = 5.0

_LABEL_STAT_COLUMNS = ("label_sum", "label_count")


def _group_keys() -> list[Column]:
    artist = lead_artist("artists")
    return [
        F.xxhash64("track_genre"),
        F.xxhash64(artist),
        F.xxhash64(artist, "album_name"),
    ]


def fold_id() -> Column:
    """Assign folds by title so that duplicate recordings cannot leak labels across folds."""
    return F.pmod(F.xxhash64("track_name"), _NUM_FOLDS)


def compute_fold_stats(train_df: DataFrame) -> DataFrame:
    """Compute the sum and count of ``label`` per ``level``, ``group`` and ``fold``."""
    groups = F.posexplode(F.array(*_group_keys())).alias("level", "group")
    return (
        train_df.select("label", "fold", groups)
        .groupBy("level", "group", "fold")
        .agg(F.sum("label").alias("label_sum"), F.count("*").alias("label_count"))
    )


def aggregate_all_folds(fold_stats: DataFrame) -> DataFrame:
    """Sum the ``compute_fold_stats`` output across all folds of each group, for scoring."""
    return fold_stats.groupBy("level", "group").agg(
        *[F.sum(name).alias(name) for name in _LABEL_STAT_COLUMNS]
    )


def aggregate_out_of_fold(fold_stats: DataFrame) -> DataFrame:
    """Derive out-of-fold training statistics from ``compute_fold_stats`` to avoid label leakage."""
    group_window = Window.partitionBy("level", "group")
    out_of_fold = {
        name: F.sum(name).over(group_window) - F.col(name)
        for name in _LABEL_STAT_COLUMNS
    }
    return fold_stats.withColumns(out_of_fold).filter(F.col("label_count") > 0)


def add_target_encodings(
    listings: DataFrame, label_stats: DataFrame, global_mean: float
) -> DataFrame:
    """Add non-null ``TARGET_ENCODING_COLUMNS``, also joining on ``fold`` if the stats have it.

    Each mean is shrunk toward that of the next coarser group, which is also the fallback for
    unseen groups.
    """
    join_keys = ["group", "fold"] if "fold" in label_stats.columns else ["group"]
    total_weight = F.zeroifnull("label_count") + _PRIOR_WEIGHT
    encoded, prior = listings, F.lit(global_mean)
    hot_key_finders = build_hot_key_finders(
        listings, *[[key, *join_keys[1:]] for key in _group_keys()]
    )
    for level, (name, key) in enumerate(zip(TARGET_ENCODING_COLUMNS, _group_keys())):
        lookup = Lookup(
            label_stats.filter(F.col("level") == level).drop("level"), join_keys
        )
        smoothed_mean = (
            F.zeroifnull("label_sum") + _PRIOR_WEIGHT * prior
        ) / total_weight
        joined = lookup.attach_to(
            encoded.withColumn("group", key), hot=hot_key_finders[level]
        )
        encoded = joined.select(*encoded.columns, smoothed_mean.alias(name))
        prior = F.col(name)
    return encoded
