"""Model training and scoring. Each model is saved to a self-contained directory."""

from pyspark.ml.classification import LogisticRegression, NaiveBayes, NaiveBayesModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.models import encoding
from linernotes.models.features import (
    settled,
    impute_audio_features,
    compute_audio_means,
)
from linernotes.sources.outputs import VersionedOutput
from linernotes.sources.scratch import checkpoint, materialize_with_metrics, stage

# Keeps a group's log-odds finite when its labels are all true or all false.
_ODDS_MARGIN = 0.001


def _feature_columns(model: dict) -> list[Column]:
    """Return the feature columns in weight order: target encodings, then audio features."""
    encodings = [F.col(name) for name in encoding.TARGET_ENCODING_COLUMNS]
    if model["is_flag"]:
        encodings = [
            F.log((mean + _ODDS_MARGIN) / (1 + _ODDS_MARGIN - mean))
            for mean in encodings
        ]
    return [*encodings, *impute_audio_features(model["typical_sound"])]


def _fit_weights(train_df: DataFrame, fold_stats: DataFrame, model: dict) -> dict:
    """Fit ``intercept`` and ``weights`` by linear regression, or logistic for a boolean target."""
    out_of_fold_stats = checkpoint(encoding.aggregate_out_of_fold(fold_stats))
    encoded = encoding.add_target_encodings(train_df, out_of_fold_stats, model["mean"])
    examples = stage(
        encoded.select("label", F.array(*_feature_columns(model)).alias("inputs"))
    )
    estimator = LogisticRegression(tol=1e-4) if model["is_flag"] else LinearRegression()
    fitted = estimator.setRegParam(1e-3).fit(
        examples.withColumn("features", array_to_vector("inputs"))
    )
    return {
        "intercept": settled(fitted.intercept),
        "weights": [*map(settled, fitted.coefficients)],
    }


def train_estimator(listings: DataFrame, target: str, path: str) -> None:
    """Train a model for a numeric or boolean ``target`` and save it to ``path``.

    Uses audio features and target encodings of genre, artist and release.
    """
    train_df = listings.filter(F.isnotnull(target)).withColumns(
        {"label": F.col(target).cast("double"), "fold": encoding.fold_id()}
    )
    fold_stats, global_stats = materialize_with_metrics(
        checkpoint,
        encoding.compute_fold_stats(train_df),
        mean=F.try_divide(F.sum("label_sum"), F.sum("label_count")),
    )
    model = {
        "is_flag": dict(listings.dtypes)[target] == "boolean",
        "typical_sound": compute_audio_means(train_df),
        "mean": settled(global_stats["mean"]),
        "intercept": 0.0,
        "weights": [],
    }
    if global_stats["mean"] is not None:
        model.update(_fit_weights(train_df, fold_stats, model))
    with VersionedOutput(listings.sparkSession, path).new_version(model) as model_dir:
        encoding.aggregate_all_folds(fold_stats).write.parquet(f"{model_dir}/groups")


def estimate(listings: DataFrame, path: str) -> DataFrame:
    """Add the saved model's non-null ``estimate``, which is a probability for boolean targets."""
    saved = VersionedOutput(listings.sparkSession, path)
    label_stats = listings.sparkSession.read.parquet(f"{saved.current}/groups")
    model = saved.facts
    terms = [
        weight * feature
        for weight, feature in zip(model["weights"], _feature_columns(model))
    ]
    score = sum(terms, F.lit(model["intercept"]))
    prediction = 1 / (1 + F.exp(-score)) if model["is_flag"] else score
    encoded = encoding.add_target_encodings(listings, label_stats, model["mean"])
    return encoded.select(*listings.columns, prediction.alias("estimate"))


def _audio_feature_vector(model: dict) -> Column:
    return array_to_vector(
        F.array(*impute_audio_features(model["typical_sound"]))
    ).alias("features")


def train_classifier(
    listings: DataFrame, target: str, path: str, max_classes: int = 1000
) -> None:
    """Train a classifier for a low-cardinality string ``target`` and save it to ``path``.

    Uses audio features only. Gaussian naive Bayes needs just the per-class means and variances,
    so it fits in a single pass.
    """
    train_df = listings.filter(F.isnotnull(target))
    classes = sorted(
        name for (name,) in train_df.select(target).distinct().take(max_classes + 1)
    )
    if len(classes) > max_classes:
        raise ValueError(f"{target} has more than {max_classes} different values")
    model = {"classes": classes, "typical_sound": compute_audio_means(train_df)}
    with VersionedOutput(listings.sparkSession, path).new_version(model) as model_dir:
        if classes:
            label = (F.array_position(F.lit(classes), F.col(target)) - 1).alias("label")
            fitted = NaiveBayes(modelType="gaussian").fit(
                train_df.select(label, _audio_feature_vector(model))
            )
            fitted.save(f"{model_dir}/classifier")


def classify(listings: DataFrame, path: str) -> DataFrame:
    """Add the saved classifier's ``predicted`` class; null only if the training set was empty."""
    saved = VersionedOutput(listings.sparkSession, path)
    model_dir, model = saved.current, saved.facts
    if not model["classes"]:
        return listings.withColumn("predicted", F.lit(None).cast("string"))
    classifier = NaiveBayesModel.load(f"{model_dir}/classifier")
    classifier.setProbabilityCol("").setRawPredictionCol("")
    predicted = F.get(F.lit(model["classes"]), F.col("prediction").cast("int"))
    scored = classifier.transform(listings.select("*", _audio_feature_vector(model)))
    return scored.select(*listings.columns, predicted.alias("predicted"))
