"""Delay prediction models trained on historical arrivals.

Trips, routes and stops have too high a cardinality to use as categorical features. They are
target encoded with aggregations and joins instead, and a small regression is fit on the encodings.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    coalesce,
    col,
    desc,
    exp,
    hour,
    lag,
    lead,
    lit,
    row_number,
    sinh,
    weekday,
    when,
)

from kerbtime.functions.clock import MINUTE, hour_of_day
from kerbtime.operators.dedupe import deduplicate
from kerbtime.operators.joins import join_null_safe
from kerbtime.plans.punctuality.mart import RUN_KEY
from kerbtime.plans.reports.routes import LATE_SECONDS
from kerbtime.scratch import materialize, materialize_with_metric

# Feature name -> (grouping columns, smoothing: the row count at which the mean gets half weight).
TargetEncodings = Mapping[str, tuple[Sequence[str], int]]

_DELAY_CHANGE_ENCODINGS: TargetEncodings = {
    "visit_gain": (["trip_id", "stop_sequence"], 2),
    "stop_gain": (["route_id", "stop_id"], 4),
    "hour_gain": (["hour", "weekend"], 50),
}
_END_DELAY_ENCODINGS: TargetEncodings = {
    "trip_delay": (["trip_id"], 3),
    "route_hour_delay": (["route_id", "hour"], 5),
    "route_delay": (["route_id"], 10),
    "hour_delay": (["hour", "weekend"], 10),
}


def _log_compress(value: Column, scale: float) -> Column:
    """Limit outlier influence with asinh: roughly linear up to `scale`, logarithmic beyond it."""
    return scale * asinh(value / scale)


def _with_target_encodings(
    examples: DataFrame, target: Column, encodings: TargetEncodings
) -> DataFrame:
    """Add a column per encoding: the leave-one-day-out mean of `target` by key, shrunk towards 0.

    Excluding a row's own day prevents leakage, so training and test features are comparable. Trips
    have few rows per day, so trip-level encodings use window functions instead of a join.
    """
    encoded = examples.repartition("trip_id")
    for name, (keys, smoothing) in encodings.items():
        key_window = Window.partitionBy(*keys)
        total, count = F.sum(coalesce(target, lit(0.0))), F.count(target)
        if "trip_id" in keys:
            day_window = Window.partitionBy(*keys, "position_date")
            other_sum, other_count = (
                agg.over(key_window) - agg.over(day_window) for agg in (total, count)
            )
            encoded = encoded.withColumn(name, other_sum / (other_count + smoothing))
            continue
        mean = (F.sum(total).over(key_window) - total) / (
            F.sum(count).over(key_window) - count + smoothing
        )
        lookup = examples.groupBy(*keys, "position_date").agg(mean.alias(name))
        encoded = join_null_safe(encoded, lookup, [*keys, "position_date"], "left")
    return materialize(encoded, "features")


def _fit_linear(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    features: Sequence[str],
) -> Column:
    """Fit on rows with a non-null `label` and return the linear predictor as a column."""
    vector = array_to_vector(array(*features).cast("array<double>")).alias("features")
    model = estimator.fit(examples.dropna(subset="label").select("label", vector))
    terms = (
        col(name) * float(weight) for name, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def predict_downstream_delay(
    arrivals: DataFrame,
    cutoff_date: date,
    stops_ahead: int = 5,
    change_scale: int = MINUTE,
    max_jump: int = 10 * MINUTE,
) -> DataFrame:
    """Predict the delay `stops_ahead` arrivals ahead for each arrival on or after `cutoff_date`.

    The model predicts the change in delay from historical changes at that location and the run's
    trend so far. With no training data, it predicts the current delay.

    All changes are used for training, log-compressed beyond `change_scale` seconds. An increase of
    over `max_jump` seconds between two stops probably means the bus was matched to the wrong pass
    of a loop, so the change is measured from the previous delay instead.
    """
    run_window = Window.partitionBy(*RUN_KEY).orderBy("stop_sequence")
    delay = col("current_delay")
    change = col("change")
    damped_step = coalesce(change / (1 + (2 * change / max_jump) ** 4), lit(0.0))
    target = _log_compress(col("actual_delay") - col("anchor"), change_scale)
    examples, training_count = materialize_with_metric(
        arrivals.select(
            *RUN_KEY,
            "stop_sequence",
            "stop_id",
            "route_id",
            hour("planned_arrival_time").alias("hour"),
            (weekday("position_date") >= 5).alias("weekend"),
            col("delay_seconds").alias("current_delay"),
            lead("stop_sequence", stops_ahead)
            .over(run_window)
            .alias("target_sequence"),
            lead("delay_seconds", stops_ahead).over(run_window).alias("actual_delay"),
            (col("delay_seconds") - lag("delay_seconds").over(run_window)).alias(
                "change"
            ),
        )
        .withColumns(
            {
                "anchor": when(change > max_jump, delay - change).otherwise(delay),
                "step": damped_step,
                "trend": F.sum(damped_step).over(run_window)
                / (row_number().over(run_window) + 4),
            }
        )
        .dropna(subset="target_sequence")
        .withColumn(
            "label", when(col("position_date") < cutoff_date, target).cast("double")
        ),
        "examples",
        F.count("label"),
    )
    prediction = delay.cast("double")
    if training_count:
        examples = _with_target_encodings(
            examples, col("label"), _DELAY_CHANGE_ENCODINGS
        )
        features = [*_DELAY_CHANGE_ENCODINGS, "step", "trend"]
        compressed_change = _fit_linear(
            LinearRegression(regParam=1), examples, features
        )
        prediction = col("anchor") + change_scale * sinh(
            compressed_change / change_scale
        )
    return examples.filter(col("label").isNull()).select(
        *RUN_KEY,
        "stop_sequence",
        "target_sequence",
        "current_delay",
        "actual_delay",
        prediction.alias("predicted_delay"),
    )


def predict_late_runs(
    arrivals: DataFrame, visits: DataFrame, cutoff_date: date, late: int = LATE_SECONDS
) -> DataFrame:
    """Predict the probability (`risk`) that each run on or after `cutoff_date` ends late.

    Features use only data available before the run's day, so its hour comes from the timetable,
    never from observations. With no training data, the risk is 0.5.
    """
    midpoint = (F.min("arrival_s") + F.max("arrival_s")) / 2
    trip_hours = visits.groupBy("trip_id").agg(hour_of_day(midpoint).alias("hour"))
    is_training = col("position_date") < cutoff_date
    delay = col("delay_seconds")
    runs, training_count = materialize_with_metric(
        deduplicate(arrivals, RUN_KEY, [desc("stop_sequence")])
        .join(trip_hours, "trip_id", "left")
        .select(
            *RUN_KEY,
            "route_id",
            "hour",
            (weekday("position_date") >= 5).alias("weekend"),
            (delay > late).alias("ended_late"),
            when(is_training, delay > late).cast("double").alias("label"),
            # The size of the final delay is more informative about a trip than the binary label.
            when(is_training, _log_compress(delay / late, 0.5)).alias("lateness"),
        ),
        "runs",
        F.count("label"),
    )
    risk = lit(0.5)
    if training_count:
        mean_lateness = runs.agg(avg("lateness")).first()[0]
        centred_lateness = col("lateness") - mean_lateness
        runs = _with_target_encodings(runs, centred_lateness, _END_DELAY_ENCODINGS)
        estimator = LogisticRegression(regParam=0.005, tol=1e-4)
        risk = 1 / (1 + exp(-_fit_linear(estimator, runs, list(_END_DELAY_ENCODINGS))))
    return runs.filter(~is_training).select(
        *RUN_KEY, "route_id", "ended_late", risk.alias("risk")
    )
