"""Route performance reports built from validated arrivals. Delays are in seconds."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    desc,
    greatest,
    lit,
    row_number,
    when,
)

from kerbtime.operators.dedupe import top_n_per_key
from kerbtime.operators.ranks import (
    MEDIAN,
    quantile,
    build_ranked_histogram,
    count_rows_where,
)

EARLY_SECONDS = -60
LATE_SECONDS = 300
# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def on_time_performance(
    arrivals: DataFrame,
    early_threshold: int = EARLY_SECONDS,
    late_threshold: int = LATE_SECONDS,
) -> DataFrame:
    """Count early, on-time and late arrivals per route and day, with exact delay percentiles."""
    route_day_key = ("route_id", "position_date")
    delay = col("delay_seconds")
    on_time_count = count_rows_where(delay.between(early_threshold, late_threshold))
    return (
        build_ranked_histogram(arrivals, route_day_key, "delay_seconds")
        .groupBy(*route_day_key)
        .agg(
            F.sum("n").alias("arrivals"),
            count_rows_where(delay < early_threshold).alias("early"),
            on_time_count.alias("on_time"),
            count_rows_where(delay > late_threshold).alias("late"),
            (on_time_count / F.sum("n")).alias("on_time_share"),
            quantile("delay_seconds", MEDIAN).alias("p50_seconds"),
            quantile("delay_seconds", Fraction(9, 10)).alias("p90_seconds"),
        )
    )


def worst_stops_per_route(
    arrivals: DataFrame, stop_directory: DataFrame, k: int = 3, min_arrivals: int = 5
) -> DataFrame:
    """Return the `k` stops with the highest mean delay on each route."""
    stats = (
        arrivals.filter(col("route_id").isNotNull())
        .groupBy("route_id", "stop_id")
        .agg(
            count("*").alias("arrivals"),
            avg("delay_seconds").alias("avg_delay_seconds"),
        )
        .filter(col("arrivals") >= min_arrivals)
    )
    return (
        top_n_per_key(
            stats, ["route_id"], [desc("avg_delay_seconds"), "stop_id"], k, "stop_rank"
        )
        .join(stop_directory, "stop_id", "left")
        .select(
            "route_id",
            "stop_rank",
            "stop_id",
            "stop_name",
            "arrivals",
            "avg_delay_seconds",
        )
    )


def abnormal_route_days(
    arrivals: DataFrame,
    min_days: int = 5,
    min_spread: float = 30,
    threshold: float = 3.5,
) -> DataFrame:
    """Compute a robust z-score of daily mean delay within each route and flag high outliers."""
    route_window = Window.partitionBy("route_id")

    # Each route has one row per calendar day, few enough to rank in a single window partition.
    def with_median(df: DataFrame, output_col: str, value: Column) -> DataFrame:
        median_value = when(col("rank") == ceil(col("days") / 2), value)
        ranked = df.withColumn("rank", row_number().over(route_window.orderBy(value)))
        return ranked.withColumn(output_col, F.max(median_value).over(route_window))

    daily_delays = (
        arrivals.filter(col("route_id").isNotNull())
        .groupBy("route_id", "position_date")
        .agg(avg("delay_seconds").alias("day_delay"))
        .withColumn("days", count("*").over(route_window))
        .filter(col("days") >= min_days)
    )
    deviation = col("day_delay") - col("usual_delay")
    z_score = deviation / greatest(lit(min_spread), _MAD_TO_SIGMA * col("spread"))
    return (
        daily_delays.transform(with_median, "usual_delay", col("day_delay"))
        .transform(with_median, "spread", F.abs(deviation))
        .withColumns({"score": z_score, "abnormal": z_score > threshold})
        .drop("days", "rank")
    )
