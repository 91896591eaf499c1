"""Feature engineering, training and evaluation helpers shared by the supervised models."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barograph.functions.numeric import clamp

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """A model's predictions, with the model and baseline scores for the test period."""

    predictions: DataFrame
    metric: str
    test_rows: int
    score: float | None
    baseline_score: float | None


def evaluate(
    predictions: DataFrame, metric: str, model_score: Column, baseline_score: Column
) -> Evaluation:
    """Average and log per-row model and baseline scores. Both must be null for non-test rows."""
    scores = predictions.agg(
        F.count(model_score), F.avg(model_score), F.avg(baseline_score)
    ).first()
    log.info("%s over %d test rows: %s, baseline %s", metric, *scores)
    return Evaluation(predictions, metric, *scores)


def is_before(cutoff: datetime) -> Column:
    """Return whether a reading is before ``cutoff`` in its city's local time."""
    return F.col("reading_time") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def encode_time_of_day() -> list[Column]:
    """Encode the local time of day as cyclical sine and cosine features."""
    angle = (F.hour("reading_time") + F.minute("reading_time") / 60) * (
        2 * math.pi / 24
    )
    return [F.sin(angle), F.cos(angle)]


def log_precipitation(precipitation: Column) -> Column:
    """Clamp and log-transform precipitation to limit the effect of invalid values."""
    return F.log1p(clamp(precipitation, 0.0, 30.0))


def feature_array(features: Sequence[Column]) -> Column:
    """Assemble features into an array, filling nulls with 0. Centre inputs so that 0 is neutral."""
    filled = [F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
    return F.array(*filled).alias("features")


def build_training_set(examples: DataFrame, label: Column) -> DataFrame:
    """Select the ``features`` vector and ``label`` columns that MLlib expects."""
    vectors = array_to_vector(F.col("features")).alias("features")
    return examples.select(vectors, label.cast("double").alias("label"))


def linear_score(intercept: float, weights: Sequence[float]) -> Column:
    """Build a linear model's score as a native expression; unlike ``transform``, it is compiled."""
    terms = [
        F.col("features")[index] * float(weight) for index, weight in enumerate(weights)
    ]
    return sum(terms, F.lit(float(intercept)))


def fit_least_squares(examples: DataFrame, label: Column) -> Column:
    """Fit a lightly regularised ridge regression in one pass.

    Return its prediction expression, or a literal 0 if ``examples`` is empty.
    """
    if examples.isEmpty():
        return F.lit(0.0)
    model = LinearRegression(solver="normal", regParam=1e-3).fit(
        build_training_set(examples, label)
    )
    return linear_score(model.intercept, model.coefficients)
