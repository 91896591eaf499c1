"""Impute humidity values missing from the feeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph.functions.codes import CATEGORIES
from barograph.functions.numeric import clamp
from barograph.models.learning import (
    Evaluation,
    evaluate,
    feature_array,
    fit_least_squares,
    is_before,
    log_precipitation,
    encode_time_of_day,
)
from barograph.plans.series import hourly_phase_window, with_hour_and_phase
from barograph.operators.salting import join_dimension
from barograph.session import materialize

_PRIOR_HUMIDITY = 65.0

# Shrinkage strength: a city with this many training readings gets half of its bias correction.
_PRIOR_WEIGHT = 24


def impute_humidity(hourly: DataFrame, cutoff: datetime) -> Evaluation:
    """Estimate humidity for all readings at or after the cutoff and for earlier ones missing it.

    A regression on the weather at and around each reading is adjusted by a per-city bias learned
    from training residuals. Humidity is never a feature. The baseline is the training mean.
    """
    examples = materialize(_build_examples(hourly))
    humidity = F.col("humidity_pct")
    is_training = is_before(cutoff) & humidity.isNotNull()
    train_df = examples.filter(is_training & humidity.between(0, 100))

    base_estimate = _PRIOR_HUMIDITY + fit_least_squares(
        train_df, humidity - _PRIOR_HUMIDITY
    )
    correction = F.sum(humidity - base_estimate) / (F.count("*") + _PRIOR_WEIGHT)
    corrections = materialize(
        train_df.groupBy("city_id").agg(correction.alias("correction"))
    )
    estimate = clamp(base_estimate + F.zeroifnull("correction"), 0.0, 100.0)
    inference_df = examples.filter(~is_training)
    predictions = join_dimension(
        inference_df, corrections, "city_id", ["reading_time"], "left"
    ).select(
        "city_id", "reading_time", humidity, estimate.alias("estimated_humidity_pct")
    )
    training_mean = examples.filter(is_training).agg(F.avg(humidity)).first()[0]
    return evaluate(
        predictions,
        "mean absolute error in humidity",
        F.abs(F.col("estimated_humidity_pct") - humidity),
        F.abs(F.lit(training_mean) - humidity),
    )


def _build_examples(hourly: DataFrame) -> DataFrame:
    category = F.col("weather_category")
    precipitation = F.col("precipitation_mm")
    base_features = {
        "wet": (precipitation > 0).cast("double"),
        "intensity": log_precipitation(precipitation),
        "clear": (category == "Clear").cast("double"),
    }
    windows = [hourly_phase_window().rangeBetween(-hours, hours) for hours in (2, 6)]
    features = [
        *[category == label for label in CATEGORIES],
        *[F.avg(name).over(window) for window in windows for name in base_features],
        *encode_time_of_day(),
        F.col("wet"),
        F.col("intensity"),
        clamp(F.col("temperature_c"), -50.0, 50.0),
        clamp(F.col("wind_speed_kmh"), 0.0, 80.0),
    ]
    return (
        with_hour_and_phase(hourly)
        .withColumns(base_features)
        .select("city_id", "reading_time", "humidity_pct", feature_array(features))
    )
