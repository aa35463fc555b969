"""Least squares and PCA, solved on the driver from a small scatter matrix aggregated by Spark."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linernotes.operators.moments import compute_scatter_matrix


def fit_least_squares(df: DataFrame, terms: Sequence[str], target: str) -> DataFrame:
    """Regress ``target`` on ``terms`` with an intercept, using rows where all values are finite.

    Returns one row per ``term`` with its ``coefficient``, the ``row_count`` and ``r_squared``.
    Constant or collinear terms are allowed: one of the equivalent solutions is returned.
    """
    scatter = compute_scatter_matrix(df, [*terms, target])
    corr = scatter.correlations
    norms = scatter.lengths
    standardised_slopes = np.linalg.lstsq(corr[:-1, :-1], corr[:-1, -1], rcond=1e-13)[0]
    slopes = standardised_slopes * norms[-1] / np.where(norms[:-1] > 0, norms[:-1], 1.0)
    coefficients = [scatter.means[-1] - slopes @ scatter.means[:-1], *slopes]
    rows = [
        {
            "term": term,
            "coefficient": coefficient if scatter.row_count else None,
            "row_count": scatter.row_count,
            "r_squared": standardised_slopes @ corr[:-1, -1] if norms[-1] > 0 else None,
        }
        for term, coefficient in zip(["intercept", *terms], coefficients)
    ]
    schema = {
        "term": "string",
        "coefficient": "double",
        "row_count": "int64",
        "r_squared": "double",
    }
    return df.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema(schema))
    )


def principal_components(
    df: DataFrame, features: Sequence[str], num_components: int = 3
) -> DataFrame:
    """Compute the leading eigenvectors of the feature correlation matrix, using complete rows.

    Returns one row per ``component`` and ``feature``; each component's largest ``loading`` is
    positive. The result is empty if any feature is constant, as its correlations are undefined.
    """
    scatter = compute_scatter_matrix(df, features)
    rows = []
    if scatter.lengths.all():
        eigenvalues, eigenvectors = np.linalg.eigh(scatter.correlations)
        for component in range(1, num_components + 1):
            loadings = eigenvectors[:, -component]
            loadings = loadings * np.sign(loadings[np.abs(loadings).argmax()])
            rows += [
                {
                    "component": component,
                    "feature": feature,
                    "loading": loading,
                    "explained_share": eigenvalues[-component] / len(features),
                    "row_count": scatter.row_count,
                }
                for feature, loading in zip(features, loadings)
            ]
    schema = {
        "component": "int32",
        "feature": "string",
        "loading": "double",
        "explained_share": "double",
        "row_count": "int64",
    }
    return df.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema(schema))
    )
