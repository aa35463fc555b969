"""Per-group statistics for a metric across the low, middle and high bands of another column."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linernotes.functions.aggregates import variance
from linernotes.functions.numeric import BANDS, MID_TEMPO, band, f_test_p_value
from linernotes.operators.reshape import reuse_aggregate

SIGNIFICANCE_LEVEL = 0.05


def band_agg_exprs(
    banded_col: str, metric_col: str, mid_range: tuple[float, float]
) -> list[Column]:
    """Return aggregate expressions for the count and mean of a group and its three ``bands``."""

    def build_band_stats(name: str) -> Column:
        in_band = band(F.col(banded_col), mid_range) == name
        return F.struct(
            F.lit(name).alias("band"),
            F.count_if(in_band).alias("band_count"),
            F.avg(F.when(in_band, F.col(metric_col))).alias("band_mean"),
        )

    return [
        F.count("*").alias("group_count"),
        F.avg(metric_col).alias("group_mean"),
        F.array(*map(build_band_stats, BANDS)).alias("bands"),
    ]


def _aggregate_bands_by_group(
    df: DataFrame,
    group_col: str,
    banded_col: str,
    metric_col: str,
    mid_range: tuple[float, float],
) -> DataFrame:
    """Aggregate to one row per group using ``band_agg_exprs``."""
    return df.groupBy(group_col).agg(*band_agg_exprs(banded_col, metric_col, mid_range))


def get_top_group_bands(
    df: DataFrame,
    group_col: str,
    banded_col: str,
    metric_col: str,
    k: int = 5,
    mid_range: tuple[float, float] = MID_TEMPO,
    group_stats: DataFrame | None = None,
) -> DataFrame:
    """Return the count and mean per non-empty band for the ``k`` groups with the highest mean.

    Bands are aggregated with their group, so only one scan and one shuffle are needed. The null
    group can take a top-``k`` slot but is excluded from the output. Pass ``group_stats`` to reuse
    precomputed ``band_agg_exprs`` results.
    """
    return (
        reuse_aggregate(
            group_stats,
            _aggregate_bands_by_group(df, group_col, banded_col, metric_col, mid_range),
        )
        .orderBy(F.desc_nulls_last("group_mean"), F.asc_nulls_last(group_col))
        .limit(k)
        .select(group_col, "group_mean", F.inline("bands"))
        .filter(F.isnotnull(group_col) & (F.col("band_count") > 0))
    )


def flag_best_bands(
    df: DataFrame,
    group_col: str,
    banded_col: str,
    metric_col: str,
    mid_range: tuple[float, float] = MID_TEMPO,
) -> DataFrame:
    """Return each group's non-empty bands with their share of its rows and an ``is_best`` flag.

    The best band has the highest mean; a tie goes to the lower band.
    """
    max_mean = F.array_max("bands.band_mean")
    best = F.get(F.filter("bands", lambda stats: stats.band_mean == max_mean), 0)
    return (
        _aggregate_bands_by_group(
            df.filter(F.isnotnull(group_col)),
            group_col,
            banded_col,
            metric_col,
            mid_range,
        )
        .select(group_col, "group_count", best.band.alias("best"), F.inline("bands"))
        .filter(F.col("band_count") > 0)
        .select(
            group_col,
            "band",
            "band_count",
            (F.col("band_count") / F.col("group_count")).alias("band_share"),
            "band_mean",
            F.col("band").eqNullSafe(F.col("best")).alias("is_best"),
        )
    )


def compute_band_significance(
    df: DataFrame,
    group_col: str,
    banded_col: str,
    metric_col: str,
    mid_range: tuple[float, float] = MID_TEMPO,
    level: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Test whether each group's best band has a significantly higher mean of a non-null metric.

    A one-way ANOVA tests whether the band means differ: ``f_statistic`` with ``band_df`` and
    ``error_df`` degrees of freedom gives ``p_value``, and ``explained_share`` is the fraction of
    variance explained by the bands (eta squared). A two-sided pooled-variance t-test then checks
    the ``lead`` of the best band over the runner-up. ``is_significant`` is true when both p-values
    are below ``level``. With fewer than two bands or no within-band variance, the test results
    are null and ``is_significant`` is false.
    """
    count = F.col("band_count")
    group_window = Window.partitionBy(group_col)
    group_mean = F.sum("band_sum").over(group_window) / F.sum(count).over(group_window)
    band_stats = (
        df.groupBy(group_col, band(F.col(banded_col), mid_range).alias("band"))
        .agg(
            F.count("*").alias("band_count"),
            F.sum(metric_col).alias("band_sum"),
            F.avg(metric_col).alias("band_mean"),
            ((F.count("*") - 1) * F.zeroifnull(variance(metric_col))).alias("within"),
        )
        .withColumn("between", count * (F.col("band_mean") - group_mean) ** 2)
    )
    ss_between = F.sum("between")
    ss_within = F.sum("within")
    band_dof = F.count("*") - 1
    error_dof = F.sum(count) - F.count("*")
    band_position = F.array_position(F.lit(list(BANDS)), F.col("band"))
    sortable_bands = F.collect_list(
        F.struct(-F.col("band_mean"), band_position, "band", "band_mean", count)
    )
    best, runner_up = (F.get(F.sort_array(sortable_bands), rank) for rank in (0, 1))
    lead_variance = F.try_divide(ss_within, error_dof) * (
        1 / best.band_count + 1 / runner_up.band_count
    )
    test_stats = band_stats.groupBy(group_col).agg(
        F.sum(count).alias("group_count"),
        best.band.alias("best_band"),
        F.try_divide(ss_between * error_dof, ss_within * band_dof).alias("f_statistic"),
        F.try_divide(ss_between, ss_between + ss_within).alias("explained_share"),
        band_dof.alias("band_df"),
        error_dof.alias("error_df"),
        runner_up.band.alias("runner_up_band"),
        (best.band_mean - runner_up.band_mean).alias("lead"),
        F.sqrt(lead_variance).alias("lead_standard_error"),
    )
    t_statistic = F.try_divide("lead", "lead_standard_error")
    p_values = {
        "p_value": f_test_p_value(
            F.col("f_statistic"), F.col("band_df"), F.col("error_df")
        ),
        "lead_p_value": f_test_p_value(t_statistic**2, F.lit(1), F.col("error_df")),
    }
    is_significant = (F.col("p_value") < level) & (F.col("lead_p_value") < level)
    return test_stats.withColumns(p_values).withColumn(
        "is_significant", is_significant.eqNullSafe(True)
    )
