"""Tests for the models, which must be free of target leakage."""

from __future__ import annotations

import math
from datetime import datetime
from statistics import fmean

import pytest
from pyspark.sql import DataFrame

from barograph.models.category import infer_unknown_category
from barograph.models.humidity import impute_humidity
from barograph.models.rain import predict_rain
from barograph.models.temperature import forecast_temperature
from barograph.sources.dataset import Dataset
from tests.comparison import collect_rows

CUTOFF = datetime(2026, 3, 17)

# Deliberately unrealistic values that make any leakage easy to detect.
TAMPERED_VALUES = {
    "temperature_c": 45.0,
    "humidity_pct": 1.0,
    "precipitation_mm": 25.0,
    "wind_speed_kmh": 79.0,
    "weather_category": "Clear",
}


@pytest.mark.parametrize(
    "model, loss",
    [
        (forecast_temperature, lambda label, prediction: abs(prediction - label)),
        (impute_humidity, lambda label, prediction: abs(prediction - label)),
        (predict_rain, lambda label, prediction: (prediction - label) ** 2),
        (infer_unknown_category, lambda label, prediction: -(prediction == label)),
    ],
)
def test_model_reports_correct_score_and_beats_baseline(spark, data_dir, model, loss):
    evaluation = model(Dataset(spark, data_dir).hourly, CUTOFF)
    labeled_rows = [
        row
        for row in collect_rows(evaluation.predictions)
        if row[2] not in (None, "Unknown")
    ]
    mean_loss = fmean(loss(row[2], row[-1]) for row in labeled_rows)
    assert evaluation.test_rows == len(labeled_rows)
    assert evaluation.score == pytest.approx(abs(mean_loss))
    assert mean_loss < math.copysign(evaluation.baseline_score, mean_loss)
