"""Audio feature transforms and imputation for simple models, and the train/holdout split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.schemas import AUDIO_FEATURES

# Round fitted values so that they do not depend on floating-point summation order.
_SIGNIFICANT_DIGITS = 6


def _clamp(column: str, low: float, high: float) -> Column:
    """Clamp a column to ``[low, high]``, returning null for null or NaN."""
    value = F.col(column).cast("double")
    clamped = F.least(F.greatest(value, F.lit(low)), F.lit(high))
    return F.when(value.isNotNull() & ~F.isnan(value), clamped)


def _transform_audio_features() -> dict[str, Column]:
    """Clamp the audio features and transform the skewed ones.

    Scores in [0, 1] cluster at the bounds and get a logit; duration is long-tailed and gets a log.
    """
    log_odds = {
        name: -F.log(1 / _clamp(name, 0.001, 0.999) - 1) for name in AUDIO_FEATURES
    }
    return log_odds | {
        "loudness": _clamp("loudness", -60, 5),
        "tempo": _clamp("tempo", 30, 250),
        "duration_ms": F.log(_clamp("duration_ms", 10_000, 10_000_000)),
        "mode": _clamp("mode", 0, 1),
    }


def settled(value: float | None, digits: int = _SIGNIFICANT_DIGITS) -> float:
    """Round a fitted value to ``digits`` significant digits to remove noise; None becomes 0."""
    return float(f"{value or 0:.{digits}g}")


def compute_audio_means(listings: DataFrame) -> dict[str, float]:
    """Compute the mean of each transformed audio feature, for imputing missing values."""
    means = listings.agg(
        *[
            F.avg(value).alias(name)
            for name, value in _transform_audio_features().items()
        ]
    ).first()
    return {name: settled(mean) for name, mean in means.asDict().items()}


def impute_audio_features(means: dict[str, float]) -> list[Column]:
    """Return the transformed audio features with missing values filled from ``means``."""
    return [
        F.coalesce(value, F.lit(means[name]))
        for name, value in _transform_audio_features().items()
    ]


def is_held_out() -> Column:
    """Flag listings in the holdout set. All listings of a track are assigned to the same split."""
    return F.coalesce(F.col("track_id").rlike(r"[0-9]\z"), F.lit(False))
