"""Text quality classifier: an additive model over document-level features.

Scores depend only on the text, so duplicate rows are either all kept or all dropped. Null text is
scored as an empty string, and long text is never truncated. Other columns are neither read nor
modified, regardless of their names or nulls. Empty input produces empty output.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.llm.additive import AdditiveModel, fit_additive_model
from linernotes.llm.batches import iter_text_slices, configure_arrow_batch_size
from linernotes.llm.text_features import FEATURES, extract_text_features

QUALITY_THRESHOLD = 0.3
MAX_TRAINING_ROWS = 50_000


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> AdditiveModel:
    """Train a model on the documents that ``labels`` marks as good (1) or bad (0).

    Samples at most ``max_rows`` examples by id hash. Features are extracted on the executors, so
    the text is never collected to the driver. Other label values, null ids and labels without a
    matching document are ignored, and duplicate labels count once. With no training examples,
    every score is 0.5.
    """
    configure_arrow_batch_size(docs.sparkSession)
    sampled_labels = (
        labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(docs.select(F.col(id_column).alias("id")), "id", "semi")
        .distinct()
        .orderBy(F.xxhash64("id"), "label")
        .limit(max_rows)
    )
    train_data = (
        docs.select(
            F.col(id_column).alias("id"), F.make_valid_utf8(text_column).alias("text")
        )
        .join(F.broadcast(sampled_labels), "id")
        .select(F.xxhash64("id").alias("draw"), F.col("label").cast("int"), "text")
        .mapInArrow(_featurize_examples, "draw long, label int, features array<float>")
        .orderBy("draw", "label", "features")
        .limit(max_rows)
        .toArrow()
    )
    features = train_data["features"].combine_chunks().flatten().to_numpy()
    return fit_additive_model(
        features.reshape(-1, len(FEATURES)), train_data["label"].to_numpy()
    )


def quality_score(model: AdditiveModel, text: Column | str) -> Column:
    """Return the predicted probability that ``text`` is high quality."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for row_slice in iter_text_slices(texts):
            scores[row_slice] = model.probability(
                extract_text_features(texts[row_slice])
            )
        return pa.array(scores)

    configure_arrow_batch_size(SparkSession.active())
    return score(F.make_valid_utf8(text))


def drop_low_quality(
    docs: DataFrame,
    model: AdditiveModel,
    threshold: float = QUALITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Filter ``docs`` to rows scoring at least ``threshold``, in one pass without a shuffle."""
    return docs.filter(quality_score(model, text_column) >= threshold)


def _featurize_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            values = extract_text_features(batch["text"][row_slice]).ravel()
            features = pa.ListArray.from_arrays(
                range(0, len(values) + 1, len(FEATURES)), values
            )
            yield batch[row_slice].drop_columns("text").append_column(
                "features", features
            )
