"""Forecast the probability of precipitation, three hours ahead by default."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph.functions.numeric import clamp
from barograph.models.learning import (
    Evaluation,
    evaluate,
    feature_array,
    is_before,
    linear_score,
    log_precipitation,
    encode_time_of_day,
    build_training_set,
)
from barograph.plans.series import hourly_phase_window, with_hour_and_phase
from barograph.session import materialize

_RECENT_HOURS = 4


def predict_rain(
    hourly: DataFrame, cutoff: datetime, hours_ahead: int = 3
) -> Evaluation:
    """Predict the probability of precipitation for readings at or after the cutoff.

    Only readings with another exactly ``hours_ahead`` hours earlier are scored. A logistic
    regression uses that earlier reading and the few hours before it. The metric is the Brier
    score, and the baseline always predicts the fraction of wet readings in the training period.
    """
    examples = materialize(_build_examples(hourly, hours_ahead))
    label = F.col("is_wet").cast("double")
    train_df = examples.filter(is_before(cutoff))
    base_rate = train_df.agg(F.avg(label)).first()[0] or 0.0
    probability = F.lit(base_rate)
    if 0 < base_rate < 1:
        estimator = LogisticRegression(regParam=1e-4, maxIter=20, tol=1e-4)
        model = estimator.fit(build_training_set(train_df, label))
        probability = 1 / (
            1 + F.exp(-linear_score(model.intercept, model.coefficients))
        )
    predictions = examples.filter(~is_before(cutoff)).select(
        "city_id", "reading_time", "is_wet", probability.alias("wet_probability")
    )
    return evaluate(
        predictions,
        "Brier score of rain",
        (F.col("wet_probability") - label) ** 2,
        (base_rate - label) ** 2,
    )


def _build_examples(hourly: DataFrame, hours_ahead: int) -> DataFrame:
    humidity = F.col("humidity_pct")
    precipitation = F.col("precipitation_mm")
    base_features = {
        "wet": (precipitation > 0).cast("double"),
        "intensity": log_precipitation(precipitation),
        "humid": F.when(humidity.between(0, 100), (humidity - 65) / 15),
        "clear": (F.col("weather_category") == "Clear").cast("double"),
        "windy": (clamp(F.col("wind_speed_kmh"), 0.0, 80.0) - 15) / 10,
    }
    lag_window = hourly_phase_window().rangeBetween(-hours_ahead, -hours_ahead)
    lookback_window = hourly_phase_window().rangeBetween(
        -hours_ahead - _RECENT_HOURS, -hours_ahead
    )
    features = [
        F.avg(name).over(window)
        for window in (lag_window, lookback_window)
        for name in base_features
    ]
    return (
        with_hour_and_phase(hourly)
        .withColumns(base_features)
        .select(
            "city_id",
            "reading_time",
            (precipitation > 0).alias("is_wet"),
            (F.count("*").over(lag_window) > 0).alias("is_case"),
            feature_array([*features, *encode_time_of_day()]),
        )
        .filter("is_case")
    )
