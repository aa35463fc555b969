"""Ridge regression of a metric on two crossed factors, such as artist and genre.

Given the effects of the low-cardinality *narrow* factor (genres), those of the high-cardinality
*wide* factor (artists) have a closed form. Only the narrow effects are solved for, so the wide ones
are never collected to the driver. The largest narrow levels are strongly coupled and are solved
exactly as one block. The rest get per-level Jacobi updates, and both steps repeat until the error
bound is within tolerance.

The input is aggregated once into *cells*, one per observed pair of wide and narrow levels. Each
cell holds its row count ``n``, the metric sum ``total``, the mean-centred sum ``excess``, and
``inertia``, the row count of its wide level plus the ridge penalty.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linernotes.operators.skew import join_lookup
from linernotes.sources.scratch import materialize_with_metrics, release_staged, stage

log = logging.getLogger(__name__)

JOINT_LEVELS = 512
_MAX_ITERATIONS = 500


def _compute_coupling_matrix(cells: DataFrame, levels: list[str]) -> np.ndarray:
    """Compute the Gram matrix that couples narrow levels through their shared wide levels."""
    num_levels = len(levels)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((num_levels, num_levels))
        for batch in batches:
            entries = batch["entries"].flatten()
            rows = np.zeros((batch.num_rows, num_levels))
            row_idx = batch["entries"].value_parent_indices().to_numpy()
            rows[row_idx, entries.field("position").to_numpy()] = entries.field(
                "load"
            ).to_numpy()
            gram += rows.T @ rows
        nonzero_idx = np.flatnonzero(gram)
        yield pa.record_batch({"entry": nonzero_idx, "value": gram.flat[nonzero_idx]})

    position = F.array_position(F.lit(levels), F.col("narrow")) - 1
    sums = (
        cells.select(
            "wide", position.alias("position"), F.expr("n / sqrt(inertia) AS load")
        )
        .filter("position >= 0")
        .groupBy("wide")
        .agg(F.collect_list(F.struct("position", "load")).alias("entries"))
        .select("entries")
        .mapInArrow(compute_partial_gram, "entry bigint, value double")
        .groupBy("entry")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    matrix = np.zeros((num_levels, num_levels))
    matrix.flat[sums["entry"].to_numpy()] = sums["value"].to_numpy()
    return matrix


def _compute_residuals(cells: DataFrame, penalty: float) -> tuple[DataFrame, float]:
    """Return the normal-equation residual per narrow level and an error bound on the effects.

    The system is diagonally dominant by ``margin``, so the error in any effect is at most the
    largest ``abs(residual) / margin``.
    """
    partial_residual = F.expr("excess - n * effect")
    wide_effect = F.sum(partial_residual).over(Window.partitionBy("wide")) / F.col(
        "inertia"
    )
    levels = (
        cells.withColumn("left_over", partial_residual - F.col("n") * wide_effect)
        .groupBy("narrow", "effect")
        .agg(
            F.sum("n").alias("rows"),
            F.sum("total").alias("total"),
            (F.sum("left_over") - penalty * F.col("effect")).alias("residual"),
            (penalty + F.expr("sum(n * (1 - n / inertia))")).alias("stiffness"),
            (penalty * (1 + F.expr("sum(n / inertia)"))).alias("margin"),
        )
    )
    levels, metrics = materialize_with_metrics(
        stage, levels, error=F.expr("max(abs(residual) / margin)")
    )
    return levels, metrics["error"] or 0.0


def _solve_narrow_effects(
    cells: DataFrame, penalty: float, tolerance: float, joint_levels: int
) -> tuple[DataFrame, DataFrame]:
    """Iterate to convergence and return the narrow levels and cells, both with ``effect``."""
    fitted = cells.withColumn("effect", F.lit(0.0))
    normal_matrix = None
    for _ in range(_MAX_ITERATIONS):
        levels, error = _compute_residuals(fitted, penalty)
        log.info("effects: off by at most %.3g", error)
        if error <= tolerance:
            return levels, fitted
        top_levels = (
            levels.orderBy(F.desc("rows"), "narrow").limit(joint_levels).toArrow()
        )
        if normal_matrix is None:
            coupling = _compute_coupling_matrix(cells, top_levels["narrow"].to_pylist())
            normal_matrix = np.diag(top_levels["rows"].to_numpy() + penalty) - coupling
        steps = np.linalg.solve(normal_matrix, top_levels["residual"].to_numpy())
        joint_steps = cells.sparkSession.createDataFrame(
            pa.table({"narrow": top_levels["narrow"], "step": steps})
        )
        effects = levels.join(F.broadcast(joint_steps), "narrow", "left").selectExpr(
            "narrow", "effect + coalesce(step, residual / stiffness) AS effect"
        )
        fitted = join_lookup(cells, effects, ["narrow"], "inner")
        release_staged(levels)
    raise RuntimeError(
        f"effects are still off by up to {error} after {_MAX_ITERATIONS} sweeps"
    )


def fit_crossed_effects(
    df: DataFrame,
    wide_col: str,
    narrow_col: str,
    metric: str,
    penalty: float = 10.0,
    tolerance: float = 0.001,
    joint_levels: int = JOINT_LEVELS,
) -> DataFrame:
    """Fit an ``effect`` per level of both string columns, within ``tolerance`` of the optimum.

    The effects minimise the squared error of overall mean + wide effect + narrow effect, with L2
    regularisation of strength ``penalty``. ``kind`` names the column that a level belongs to.
    """
    cells, global_stats = materialize_with_metrics(
        stage,
        df.dropna(subset=[wide_col, narrow_col, metric])
        .groupBy(F.col(wide_col).alias("wide"), F.col(narrow_col).alias("narrow"))
        .agg(F.count("*").alias("n"), F.sum(metric).alias("total"))
        .withColumn(
            "inertia", F.sum("n").over(Window.partitionBy("wide")) + float(penalty)
        ),
        mean=F.expr("try_divide(sum(total), sum(n))"),
    )
    cells = cells.withColumn(
        "excess", F.col("total") - F.col("n") * (global_stats["mean"] or 0.0)
    )
    narrow_levels, fitted = _solve_narrow_effects(
        cells, penalty, tolerance, joint_levels
    )
    wide_levels = fitted.groupBy("wide", "inertia").agg(
        F.sum("n").alias("rows"),
        F.sum("total").alias("total"),
        F.expr("sum(excess - n * effect) / inertia").alias("effect"),
    )
    output_cols = [
        F.col("rows").alias("row_count"),
        (F.col("total") / F.col("rows")).alias(f"avg_{metric}"),
        "effect",
    ]
    wide_rows = wide_levels.select(
        F.lit(wide_col).alias("kind"), F.col("wide").alias("name"), *output_cols
    )
    return wide_rows.union(
        narrow_levels.select(F.lit(narrow_col), "narrow", *output_cols)
    )
