"""Forecast temperature one hour ahead."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barograph.functions.numeric import clamp
from barograph.models.learning import (
    Evaluation,
    evaluate,
    feature_array,
    fit_least_squares,
    is_before,
    encode_time_of_day,
)
from barograph.plans.series import hourly_phase_window, with_hour_and_phase
from barograph.session import materialize

# An hourly change larger than this is treated as a sensor fault.
_MAX_STEP_C = 6.0


def forecast_temperature(hourly: DataFrame, cutoff: datetime) -> Evaluation:
    """Forecast each reading at or after the cutoff that has a reading exactly one hour earlier.

    A single regression for all cities predicts the change from the last non-spike temperature,
    using the time of day and the previous 24 hours. The baseline repeats the previous value.
    """
    examples = materialize(_build_examples(hourly))
    delta = F.col("actual_c") - F.col("level")
    train_df = examples.filter(is_before(cutoff) & (F.abs(delta) <= _MAX_STEP_C))
    predicted = F.col("level") + fit_least_squares(train_df, delta)
    predictions = examples.filter(~is_before(cutoff)).select(
        "city_id",
        "reading_time",
        "actual_c",
        "previous_c",
        predicted.alias("predicted_c"),
    )
    return evaluate(
        predictions,
        "mean absolute error in temperature",
        F.abs(F.col("predicted_c") - F.col("actual_c")),
        F.abs(F.col("previous_c") - F.col("actual_c")),
    )


def _build_examples(hourly: DataFrame) -> DataFrame:
    def lag_temperature(hours: int) -> Column:
        return F.max("temperature_c").over(
            hourly_phase_window().rangeBetween(-hours, -hours)
        )

    def clamp_delta(delta: Column) -> Column:
        return clamp(delta, -_MAX_STEP_C, _MAX_STEP_C)

    lookback_window = hourly_phase_window().rangeBetween(-24, -1)
    history = with_hour_and_phase(hourly).select(
        "city_id",
        "reading_time",
        F.col("temperature_c").alias("actual_c"),
        lag_temperature(1).alias("previous_c"),
        lag_temperature(2).alias("second_c"),
        lag_temperature(3).alias("third_c"),
        F.avg(clamp(F.col("temperature_c"), -100.0, 100.0))
        .over(lookback_window)
        .alias("day_mean_c"),
    )

    lag_1h = F.col("previous_c")
    lag_2h = F.col("second_c")
    level = F.col("level")
    was_spike = (F.abs(lag_1h - lag_2h) > _MAX_STEP_C) & (
        F.abs(lag_1h - F.col("day_mean_c")) > F.abs(lag_2h - F.col("day_mean_c"))
    )
    lag_deltas = [F.col(name) - level for name in ("second_c", "third_c")]
    features = [
        *encode_time_of_day(),
        *[F.when(F.abs(delta) <= _MAX_STEP_C, delta) for delta in lag_deltas],
        clamp_delta(F.col("day_mean_c") - level),
    ]
    return (
        history.filter(lag_1h.isNotNull())
        .withColumn("level", F.when(was_spike, lag_2h).otherwise(lag_1h))
        .select(
            "city_id",
            "reading_time",
            "actual_c",
            lag_1h,
            level,
            feature_array(features),
        )
    )
