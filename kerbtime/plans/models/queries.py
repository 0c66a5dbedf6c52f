"""Entry points that run each model on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbtime import defaults
from kerbtime.plans.models import patterns, predictions, shapes, trip_matching
from kerbtime.plans.views import Views


def predict_downstream_delay(
    spark: SparkSession, data_dir: str, cutoff_date: date = defaults.FIRST_UNSEEN_DATE
) -> DataFrame:
    """Predict each bus's delay five stops ahead."""
    return predictions.predict_downstream_delay(
        Views(spark, data_dir).arrivals(), cutoff_date
    )


def predict_late_runs(
    spark: SparkSession, data_dir: str, cutoff_date: date = defaults.FIRST_UNSEEN_DATE
) -> DataFrame:
    """Predict the probability that each run ends late."""
    views = Views(spark, data_dir)
    return predictions.predict_late_runs(views.arrivals(), views.visits(), cutoff_date)


def route_delay_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster routes by their daily delay profile."""
    return patterns.route_delay_profiles(Views(spark, data_dir).arrivals())


def delay_factor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of route, hour and weekday on delay."""
    return patterns.delay_factor_effects(Views(spark, data_dir).arrivals())


def infer_missing_trips(
    spark: SparkSession, data_dir: str, cutoff_date: date = defaults.FIRST_UNSEEN_DATE
) -> DataFrame:
    """Infer the trip each bus was running, independently of its reported trip."""
    views = Views(spark, data_dir)
    return trip_matching.infer_missing_trips(
        views.fixes(motion=False), views.visits(), cutoff_date
    )


def learn_route_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the driven shape of each route and direction, including regular variants."""
    views = Views(spark, data_dir)
    return shapes.learn_route_shapes(views.fixes(), views.visits())
