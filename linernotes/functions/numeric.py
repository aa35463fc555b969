"""Clean, bin and label numeric columns."""

import math
import sys
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels in ascending order, and the inclusive BPM bounds of the "mid" tempo band.
BANDS = ("low", "mid", "high")
MID_TEMPO = (100, 120)

# Magnitude thresholds for weak and strong correlations.
WEAK_CORRELATION = 0.05
STRONG_CORRELATION = 0.25

_SIMPSON_STEPS = 1000


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def finite(name: str) -> Column:
    """Cast the named column to double, replacing NaN and infinities with null."""
    value = f"double({quote_identifier(name)})"
    return F.expr(f"if(abs({value}) <= {sys.float_info.max}, {value}, null)")


def all_finite(names: Iterable[str]) -> Column:
    """Return whether all named columns are finite. The result is never null."""
    magnitude = " + ".join(f"abs(double({quote_identifier(name)}))" for name in names)
    return F.coalesce(F.expr(magnitude) < math.inf, F.lit(False))


def bin_index(value: Column, width: Column | float) -> Column:
    """Return ``value / width`` truncated toward zero, or null on NaN or 64-bit overflow."""
    index = value.cast("double") / width
    return F.when((index >= -(2.0**63)) & (index < 2.0**63), index).cast("bigint")


def bin_start(value: Column, width: int) -> Column:
    """Truncate an integer toward zero to a multiple of ``width``."""
    return value - value % width


def band(value: Column, mid_range: tuple[float, float] = MID_TEMPO) -> Column:
    """Return the band label for ``value``. Null and NaN map to the highest band."""
    low, mid, high = BANDS
    return (
        F.when(value < mid_range[0], low)
        .when(value <= mid_range[1], mid)
        .otherwise(high)
    )


def effect_label(
    correlation: Column,
    weak: float = WEAK_CORRELATION,
    strong: float = STRONG_CORRELATION,
) -> Column:
    """Map a correlation to a label from ``strong_negative`` to ``strong_positive``.

    Null, NaN and values in ``[-weak, weak)`` map to ``neutral``.
    """
    return (
        F.when(correlation.isNull() | F.isnan(correlation), "neutral")
        .when(correlation <= -strong, "strong_negative")
        .when(correlation < -weak, "weak_negative")
        .when(correlation < weak, "neutral")
        .when(correlation < strong, "weak_positive")
        .otherwise("strong_positive")
    )


def f_test_p_value(f_statistic: Column, effect_df: Column, error_df: Column) -> Column:
    """Compute the upper-tail p-value of an F statistic with one or two effect degrees of freedom.

    Substituting ``tan(angle) ** 2 = F * effect_df / error_df`` makes the density a product of
    sine and cosine powers, which Simpson's rule integrates to about nine decimal places. A squared
    t statistic is an F statistic with one effect degree of freedom.
    """

    def integrate_tail(lower_bound: Column) -> Column:
        step_size = (
            F.least(math.pi / 2 - lower_bound, 10 / F.sqrt(error_df)) / _SIMPSON_STEPS
        )

        def add_term(acc: Column, step: Column) -> Column:
            angle = lower_bound + step * step_size
            weight = F.when(step.isin(0, _SIMPSON_STEPS), 1).otherwise(
                2 + 2 * (step % 2)
            )
            return acc + weight * F.sin(angle) ** (effect_df - 1) * F.cos(angle) ** (
                error_df - 1
            )

        return step_size * F.aggregate(
            F.sequence(F.lit(0), F.lit(_SIMPSON_STEPS)), F.lit(0.0), add_term
        )

    observed_angle = F.atan(F.sqrt(f_statistic * effect_df / error_df))
    return F.when(
        f_statistic.isNotNull(),
        integrate_tail(observed_angle) / integrate_tail(F.lit(0.0)),
    )
