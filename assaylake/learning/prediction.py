"""Predict insulin resistance and the SSPG test result from molecular profiles.

Both models are ridge-penalised linear models on subject profiles, so all samples of a subject fall in
one fold. The penalty is derived from the numbers of entities and training subjects rather than tuned,
so no held-out label leaks into the model that predicts it.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.analysis.levels import Panel
from assaylake.functions.numbers import finite, indicator
from assaylake.learning.features import prepare_training_data, subject_profiles
from assaylake.operators.ordered import with_row_numbers
from assaylake.operators.reshape import union_all
from assaylake.operators.skew import lookup
from assaylake.operators.vectors import dot
from assaylake.schema import ENTITY_KEY
from assaylake.workspace import materialize, run_concurrently

_WEIGHTS_SCHEMA = "layer string, entity_id string, mean_value double, weight double"
_SUMMARY_SCHEMA = "outcome string, intercept double"
_METRICS_SCHEMA = "measure string, value double"

# The prior precision of a standardised coefficient, per entity in the profile.
_LOGISTIC_PENALTY = 0.1
_LINEAR_PENALTY = 0.5


@dataclass(frozen=True)
class LinearModel:
    """A linear model that scores a profile as ``intercept + weights @ profile``."""

    intercept: float
    weights: np.ndarray


@dataclass(frozen=True)
class Outcome:
    """A prediction target and the functions used to fit and evaluate its model."""

    name: str
    label: Callable[[], Column]
    """Returns a subject's label as a double, or null if it is unknown."""
    fit: Callable[[DataFrame, int], LinearModel]
    """Fits a model on ``label`` and ``features``, given the number of features."""
    response: Callable[[Column], Column]
    """Maps the linear score to the prediction (the inverse link function)."""
    quality: Callable[[DataFrame], DataFrame]
    """Computes one row of evaluation metrics from held-out ``label`` and ``predicted`` values."""


def train(
    outcome: Outcome,
    levels: DataFrame,
    samples: DataFrame,
    subjects: DataFrame,
    model_path: str,
    n_folds: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cross-validate and save a model, and predict the outcome for every measured subject.

    Returns ``subject_id, label, fold, predicted``. Labelled subjects get out-of-fold predictions.
    Unlabelled subjects have a null fold and are scored by the final model, trained on all labels.
    The final model is saved in the new folder ``model_path`` with its metrics (see ``read_cv_metrics``).
    """
    profiles, panel = subject_profiles(levels, samples, subjects)
    labels = subjects.select("subject_id", outcome.label().alias("label"))
    measured_subjects = materialize(
        profiles.select("subject_id").join(labels, "subject_id")
    )
    fold_assignments = materialize(
        measured_subjects.join(
            _assign_folds(measured_subjects, n_folds, seed), "subject_id", "left"
        ).fillna(0, "fold")
    )
    dataset = materialize(lookup(profiles, fold_assignments, ["subject_id"]))
    labelled = prepare_training_data(
        dataset.where(F.col("fold") > 0), panel.total_width
    )

    def fit_excluding_fold(fold: int) -> LinearModel:
        return outcome.fit(
            labelled.where(F.col("fold") != fold).select("label", "features"),
            panel.total_width,
        )

    # Fold 0 holds the unlabelled subjects, so excluding it trains the final model on all labels.
    models = run_concurrently(
        dataset.sparkSession,
        *(partial(fit_excluding_fold, fold) for fold in range(n_folds + 1)),
    )
    predictions = materialize(_predict_by_fold(outcome, dataset, models))
    _save_model(
        outcome,
        models[0],
        panel,
        outcome.quality(predictions.dropna(subset="fold")),
        model_path,
    )
    return predictions


def read_cv_metrics(spark: SparkSession, model_path: str) -> DataFrame:
    """Read a saved model's cross-validation metrics as ``measure`` and ``value`` columns."""
    return spark.read.schema(_METRICS_SCHEMA).json(f"{model_path}/quality")


def score(model_path: str, levels: DataFrame, samples: DataFrame) -> DataFrame:
    """Apply a saved model to the subjects of the given samples.

    Returns ``predicted`` and ``n_entities``, the number of the model's entities measured for the subject.
    """
    spark = levels.sparkSession
    summary = spark.read.schema(_SUMMARY_SCHEMA).json(f"{model_path}/summary").first()
    panel = Panel.of(
        spark.read.schema(_WEIGHTS_SCHEMA).parquet(f"{model_path}/weights")
    )
    values = union_all(
        panel.subject_means(materialize(levels), samples.dropna(subset="subject_id"))
    )
    weighted_sum = F.coalesce(
        F.sum((F.col("value") - F.col("mean_value")) * F.col("weight")), F.lit(0.0)
    )
    predicted = OUTCOMES[summary.outcome].response(summary.intercept + weighted_sum)
    return (
        lookup(values, panel.across_layers, ["position"], "left")
        .groupBy("subject_id")
        .agg(F.count("weight").alias("n_entities"), predicted.alias("predicted"))
    )


def _assign_folds(subjects: DataFrame, n_folds: int, seed: int) -> DataFrame:
    """Assign labelled subjects to folds round-robin in random order, so fold sizes differ by at most one."""
    sort_key = F.xxhash64(F.lit(seed), "subject_id").alias("lot")
    labelled = subjects.where(F.col("label").isNotNull()).select("subject_id", sort_key)
    numbered = with_row_numbers(labelled, ["lot", "subject_id"], "turn")
    return numbered.select(
        "subject_id", ((F.col("turn") - 1) % n_folds + 1).cast("int").alias("fold")
    )


def _predict_by_fold(
    outcome: Outcome, dataset: DataFrame, models: list[LinearModel]
) -> DataFrame:
    model_table = pa.Table.from_pylist(
        [{"fold": fold, **vars(model)} for fold, model in enumerate(models)]
    )
    broadcast_models = F.broadcast(dataset.sparkSession.createDataFrame(model_table))
    predicted = outcome.response(F.col("intercept") + dot("values", "weights"))
    return dataset.join(broadcast_models, "fold").select(
        "subject_id",
        "label",
        F.nullif("fold", F.lit(0)).alias("fold"),
        predicted.alias("predicted"),
    )


def _save_model(
    outcome: Outcome,
    model: LinearModel,
    panel: Panel,
    metrics: DataFrame,
    model_path: str,
) -> None:
    """Save the model as a plain table of weights by entity, so people and other tools can read it."""
    spark = metrics.sparkSession
    weights_by_position = pa.table(
        {"position": np.arange(1, len(model.weights) + 1), "weight": model.weights}
    )
    weights = panel.across_layers.join(
        spark.createDataFrame(weights_by_position), "position"
    )
    unpivoted_metrics = metrics.unpivot([], metrics.columns, "measure", "value")
    run_concurrently(
        spark,
        lambda: weights.select(*ENTITY_KEY, "mean_value", "weight").write.parquet(
            f"{model_path}/weights"
        ),
        lambda: unpivoted_metrics.write.json(f"{model_path}/quality"),
    )
    # Scoring requires the summary, so write it last to prevent a partially saved model from being used.
    summary = pa.table({"outcome": [outcome.name], "intercept": [model.intercept]})
    spark.createDataFrame(summary).write.json(f"{model_path}/summary")


def _fit_logistic(training: DataFrame, width: int) -> LinearModel:
    n_subjects, n_positive = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if not width or n_positive in (0, n_subjects):
        return LinearModel(
            math.log((n_positive + 1) / (n_subjects - n_positive + 1)), np.zeros(width)
        )
    model = LogisticRegression(
        regParam=_LOGISTIC_PENALTY * width / n_subjects, tol=1e-3
    ).fit(training)
    return LinearModel(model.intercept, model.coefficients.toArray())


def _fit_linear(training: DataFrame, width: int) -> LinearModel:
    n_subjects, mean, sd = training.agg(
        F.count("*"), F.avg("label"), F.stddev_pop("label")
    ).first()
    if not width or not sd:
        return LinearModel(mean or 0.0, np.zeros(width))
    # Spark divides the penalty by the label's standard deviation.
    model = LinearRegression(regParam=sd * _LINEAR_PENALTY * width / n_subjects).fit(
        training
    )
    return LinearModel(model.intercept, model.coefficients.toArray())


def _classification_metrics(held_out: DataFrame) -> DataFrame:
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="predicted", numBins=0)
    auc = (
        evaluator.evaluate(held_out)
        if held_out.select("label").distinct().count() == 2
        else None
    )
    return held_out.agg(
        F.count("*").alias("n_subjects"),
        F.lit(auc).cast("double").alias("area_under_roc"),
        F.avg((F.col("predicted") - F.col("label")) ** 2).alias("brier_score"),
    )


def _regression_metrics(held_out: DataFrame) -> DataFrame:
    rmse = F.sqrt(F.avg((F.col("predicted") - F.col("label")) ** 2))
    return held_out.agg(
        F.count("*").alias("n_subjects"),
        rmse.alias("root_mean_squared_error"),
        F.try_divide(rmse, F.stddev_samp("label")).alias("error_over_sd"),
    )


INSULIN_RESISTANCE = Outcome(
    name="insulin_resistance",
    label=lambda: indicator("insulin_status", "IR", "IS"),
    fit=_fit_logistic,
    response=lambda log_odds: 1 / (1 + F.exp(-log_odds)),
    quality=_classification_metrics,
)
SSPG_LEVEL = Outcome(
    name="sspg_level",
    label=lambda: finite("sspg_level"),
    fit=_fit_linear,
    response=lambda level: level,
    quality=_regression_metrics,
)
OUTCOMES = {outcome.name: outcome for outcome in (INSULIN_RESISTANCE, SSPG_LEVEL)}
