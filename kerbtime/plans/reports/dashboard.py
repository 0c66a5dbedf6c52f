"""Reports on the mart. Delays are in whole minutes and are negative for early arrivals."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    floor,
    grouping,
    grouping_id,
    row_number,
    try_divide,
    unix_date,
    when,
)

from kerbtime.functions.clock import delay_minutes, hour_label
from kerbtime.functions.geo import STOP_COORDS, location_label
from kerbtime.operators.ranks import build_ranked_histogram
from kerbtime.scratch import materialize


def filter_mart(
    mart: DataFrame,
    start: date | None = None,
    end: date | None = None,
    routes: Collection[str] | None = None,
) -> DataFrame:
    """Filter by inclusive date range and routes. Date filters prune partitions of a stored mart."""
    if start is not None:
        mart = mart.filter(col("position_date") >= start)
    if end is not None:
        mart = mart.filter(col("position_date") <= end)
    if routes is not None:
        mart = mart.filter(col("route_id").isin(list(routes)))
    return mart


def mean_delay() -> Column:
    """Compute `avg_delay` from the `total_delay` and `arrivals` columns."""
    return try_divide("total_delay", "arrivals").alias("avg_delay")


def rollup_aggregates() -> list[Column]:
    """Return the expressions that roll up `aggregate_delays` output to a coarser grain."""
    return [F.sum(name).alias(name) for name in ("arrivals", "total_delay")]


def aggregate_delays(mart: DataFrame, *keys: str) -> DataFrame:
    """Compute `arrivals`, `total_delay` and `avg_delay` by mart columns or `planned_hour`."""
    return (
        mart.withColumn("planned_hour", F.hour("planned_arrival_time"))
        .groupBy(*keys)
        .agg(count("*").alias("arrivals"), F.sum(delay_minutes()).alias("total_delay"))
        .select("*", mean_delay())
    )


def average_delay(mart: DataFrame) -> DataFrame:
    """Aggregate the whole mart into a single scorecard row."""
    return aggregate_delays(mart)


def delay_by_hour(mart: DataFrame) -> DataFrame:
    """Compute mean delay by planned arrival hour."""
    label = hour_label("planned_hour").alias("hour_label")
    return aggregate_delays(mart, "planned_hour").select(
        "planned_hour", label, "arrivals", "avg_delay"
    )


def delay_by_route(mart: DataFrame) -> DataFrame:
    """Compute mean delay by reported route. Null route IDs form their own group."""
    return aggregate_delays(mart, "route_id").drop("total_delay")


def worst_routes(mart: DataFrame, k: int = 10) -> DataFrame:
    """The `k` routes with the longest mean delay."""
    sort_order = (desc("avg_delay"), asc_nulls_last("route_id"))
    top_k = delay_by_route(mart).orderBy(*sort_order).limit(k)
    return top_k.select(
        row_number().over(Window.orderBy(*sort_order)).alias("delay_rank"), "*"
    )


def delay_heatmap(mart: DataFrame) -> DataFrame:
    """Aggregate delay by stop location, combining stops with identical coordinates."""
    return aggregate_delays(mart, *STOP_COORDS).select(
        *STOP_COORDS,
        location_label(STOP_COORDS).alias("location"),
        "arrivals",
        "total_delay",
        "avg_delay"
    )


def dashboard(mart: DataFrame) -> DataFrame:
    """Build the 'overall', 'hour', 'route' and 'location' reports in a single scan of the mart."""
    report = (
        when(grouping("hour") == 0, "hour")
        .when(grouping("route_id") == 0, "route")
        .when(grouping("stop_lat") == 0, "location")
        .otherwise("overall")
    )
    hour = hour_label(F.hour("planned_arrival_time"))
    return (
        mart.withColumns({"hour": hour, "delay": delay_minutes()})
        .groupingSets(
            [[], ["hour"], ["route_id"], list(STOP_COORDS)],
            "hour",
            "route_id",
            *STOP_COORDS
        )
        .agg(
            report.alias("report"),
            count("*").alias("arrivals"),
            F.sum("delay").alias("total_delay"),
        )
        .filter(col("arrivals") > 0)
        .select(
            "report",
            coalesce("hour", "route_id").alias("label"),
            *STOP_COORDS,
            "arrivals",
            mean_delay()
        )
    )


def delay_cube(mart: DataFrame) -> DataFrame:
    """Compute delay totals for every combination of route, date and hour.

    `level` is the grouping ID, a bitmask of rolled-up dimensions: 4 for route, 2 for date and 1 for
    hour. The mart is pre-aggregated so the cube's eightfold expansion applies only to the totals.
    """
    dimensions = ("route_id", "position_date", "planned_hour")
    return (
        aggregate_delays(mart, *dimensions)
        .cube(*dimensions)
        .agg(grouping_id().cast("int").alias("level"), *rollup_aggregates())
        .filter(col("arrivals") > 0)
        .select("level", *dimensions, "arrivals", "total_delay", mean_delay())
    )


def route_delay_trend(mart: DataFrame) -> DataFrame:
    """Compute each route's daily mean delay, 7-day rolling mean, 7-day lag and daily rank."""
    route_arrivals = mart.filter(col("route_id").isNotNull())
    daily_delays = materialize(
        aggregate_delays(route_arrivals, "route_id", "position_date"), "route_days"
    )

    ranks = build_ranked_histogram(
        daily_delays,
        ["position_date"],
        "avg_delay",
        bucket=floor(col("avg_delay") * 10),
    ).select(
        "position_date",
        "avg_delay",
        (col("n_group") - col("n_upto") + 1).cast("int").alias("day_rank"),
    )
    route_window = Window.partitionBy("route_id").orderBy(unix_date("position_date"))
    window_7d = route_window.rangeBetween(-6, 0)
    return daily_delays.join(ranks, ["position_date", "avg_delay"]).select(
        "route_id",
        "position_date",
        "arrivals",
        "avg_delay",
        (
            F.sum("total_delay").over(window_7d) / F.sum("arrivals").over(window_7d)
        ).alias("avg_delay_7d"),
        F.max("avg_delay")
        .over(route_window.rangeBetween(-7, -7))
        .alias("week_ago_delay"),
        "day_rank",
    )
