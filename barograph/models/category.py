"""Predict weather categories for readings whose code is missing or has no label."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barograph.functions.codes import UNKNOWN
from barograph.models.learning import Evaluation, evaluate, feature_array, is_before


def infer_unknown_category(hourly: DataFrame, cutoff: datetime) -> Evaluation:
    """Predict a category for all readings at or after the cutoff and for earlier 'Unknown' ones.

    A decision tree is trained on the four measures. The metric is accuracy on the labelled test
    readings, and the baseline always predicts the majority training class. Without training
    data, every prediction is 'Unknown'.
    """
    category = F.col("weather_category")
    measures = ["temperature_c", "humidity_pct", "precipitation_mm", "wind_speed_kmh"]
    features = feature_array([*map(F.col, measures), F.isnull("humidity_pct")])
    examples = hourly.withColumn("features", array_to_vector(features))
    is_training = is_before(cutoff) & (category != UNKNOWN)
    train_df = examples.filter(is_training)
    inference_df = examples.filter(~is_training)

    indexer = StringIndexer(inputCol="weather_category", outputCol="label").fit(
        train_df
    )
    labels_by_frequency = indexer.labels or [UNKNOWN]
    predicted_category = F.lit(labels_by_frequency[0])
    if len(labels_by_frequency) > 1:
        estimator = DecisionTreeClassifier(
            maxDepth=7, maxBins=64, minInstancesPerNode=5, seed=1
        )
        model = estimator.fit(indexer.transform(train_df))
        inference_df = (
            model.setRawPredictionCol("").setProbabilityCol("").transform(inference_df)
        )
        predicted_category = F.lit(labels_by_frequency)[F.col("prediction").cast("int")]

    predictions = inference_df.select(
        "city_id",
        "reading_time",
        category,
        predicted_category.alias("predicted_category"),
    )
    actual_category = F.nullif(category, F.lit(UNKNOWN))
    return evaluate(
        predictions,
        "accuracy of categories",
        (actual_category == F.col("predicted_category")).cast("double"),
        (actual_category == labels_by_frequency[0]).cast("double"),
    )
