"""Weather category probability forecasts from a per-city Markov chain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barograph.plans.series import hourly_phase_window, with_hour_and_phase


def forecast_categories(hourly: DataFrame, hours_ahead: int = 24) -> DataFrame:
    """Forecast category probabilities by applying each city's hourly transitions to its latest state.

    Readings are first aggregated into transition counts. Each city's chain then fits in one row,
    whose size depends on the number of categories rather than the number of readings.
    """
    series_window = hourly_phase_window()
    next_is_adjacent = F.lead("hour").over(series_window) == F.col("hour") + 1
    transition_counts = (
        with_hour_and_phase(hourly)
        .withColumn(
            "target",
            F.when(next_is_adjacent, F.lead("weather_category").over(series_window)),
        )
        .groupBy("city_id", F.col("weather_category").alias("source"), "target")
        .agg(F.count("target").alias("moves"), F.max("reading_time").alias("last_seen"))
    )

    # A category with no outgoing transitions is treated as an absorbing state.
    outgoing_count = F.sum("moves").over(Window.partitionBy("city_id", "source"))
    transition = F.struct(
        "source",
        F.coalesce("target", "source").alias("target"),
        F.coalesce(F.try_divide("moves", "leaving"), F.lit(1.0)).alias("chance"),
    )
    chains = (
        transition_counts.repartition("city_id")
        .withColumn("leaving", outgoing_count)
        .groupBy("city_id")
        .agg(
            F.sort_array(F.collect_set("source")).alias("states"),
            F.sort_array(F.collect_list(transition)).alias("moves"),
            F.max_by("source", "last_seen").alias("current"),
        )
        .withColumn("inflows", F.transform("states", _transitions_into))
    )
    initial_probs = F.transform(
        "states", lambda state: (state == F.col("current")).cast("double")
    )
    steps = F.array_repeat(F.lit(0), hours_ahead)
    final_probs = F.aggregate(
        steps,
        initial_probs.cast("array<double>"),
        lambda probs, _: _apply_transitions(probs),
    )
    per_state = F.inline(F.arrays_zip("states", final_probs))
    return chains.select("city_id", per_state.alias("weather_category", "probability"))


def _transitions_into(state: Column) -> Column:
    def to_indexed_transition(transition: Column) -> Column:
        source_index = F.array_position("states", transition["source"]).cast("int") - 1
        return F.struct(
            source_index.alias("index"), transition["chance"].alias("chance")
        )

    return F.transform(
        F.filter("moves", lambda x: x["target"] == state), to_indexed_transition
    )


def _apply_transitions(probs: Column) -> Column:
    def add_inflow(acc: Column, transition: Column) -> Column:
        return acc + probs[transition["index"]] * transition["chance"]

    return F.transform(
        "inflows", lambda transitions: F.aggregate(transitions, F.lit(0.0), add_inflow)
    )
