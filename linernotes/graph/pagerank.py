"""Weighted PageRank for undirected graphs, with a guaranteed relative error bound."""

import logging
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.graph.core import Graph, is_self_loop
from linernotes.sources.scratch import materialize_with_metrics, release_staged, stage

log = logging.getLogger(__name__)

_STEPS_PER_STAGE = 7


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def pagerank(graph: Graph, damping: float = 0.85, tolerance: float = 0.01) -> DataFrame:
    """Return each node's ``degree``, ``strength`` and PageRank ``score``. Scores average 1.

    An undirected graph has real eigenvalues, so Chebyshev acceleration (Golub and Varga, 1961)
    applies and needs under a third of the steps of power iteration. The loop ends when a power
    iteration step would change no score by more than ``tolerance * (1 - damping)``, which bounds
    the relative error of every score by ``tolerance``.
    """
    agg_exprs = [
        F.count_if(~is_self_loop()).alias("degree"),
        F.sum("weight").alias("strength"),
        (1 - damping + damping * F.expr("sum(score * weight / strength)")).alias(
            "stepped"
        ),
        *[
            F.max(F.when(is_self_loop(), F.col(name))).alias(name)
            for name in ("score", "previous")
        ],
    ]
    weights = _chebyshev_weights(damping)
    state = graph.nodes().selectExpr(
        "node", "strength", "1d AS score", "1d AS previous"
    )
    while True:
        previous_state = state
        for weight in islice(weights, _STEPS_PER_STAGE):
            state = graph.step(state, *agg_exprs).selectExpr(
                "node",
                "degree",
                "strength",
                "stepped",
                f"previous + {weight}d * (stepped - previous) AS score",
                "score AS previous",
            )
        state, metrics = materialize_with_metrics(
            stage, state, move=F.expr("max(abs(stepped - previous))")
        )
        release_staged(previous_state)
        log.info("pagerank: scores still move by up to %s", metrics["move"])
        if (metrics["move"] or 0) <= tolerance * (1 - damping):
            return state.selectExpr("node", "degree", "strength", "stepped AS score")
