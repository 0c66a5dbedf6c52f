"""Approximate delay metrics from sketches and samples whose size does not grow with history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    grouping,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from kerbtime.functions.clock import seconds_between
from kerbtime.operators.dedupe import top_n_per_key
from kerbtime.plans.punctuality.mart import RUN_KEY
from kerbtime.scratch import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_delay_quantiles(mart: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate the p50, p90 and p99 delay in seconds, per route and overall.

    The relative rank error is at most 1/`accuracy`.
    """
    delay = seconds_between("planned_arrival_time", "actual_arrival_time")
    return (
        mart.select("route_id", delay.alias("delay"))
        .rollup("route_id")
        .agg(
            when(grouping("route_id") == 1, "all").otherwise("route").alias("scope"),
            count("*").alias("arrivals"),
            percentile_approx("delay", list(QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )
        .filter(col("arrivals") > 0)
        .select(
            "scope",
            "route_id",
            "arrivals",
            *(
                col("quantiles")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def sampled_route_delay(
    arrivals: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample each route's runs uniformly for auditing and estimate its mean delay from them.

    Runs are selected by a hash of their key, so the sample depends on the seed, not on row order.
    """
    runs = materialize(
        arrivals.filter(col("route_id").isNotNull())
        .groupBy("route_id", *RUN_KEY)
        .agg(avg("delay_seconds").alias("run_delay")),
        "runs",
    )
    sample_hash = xxhash64(lit(seed), "route_id", *RUN_KEY)
    run_counts = runs.groupBy("route_id").agg(count("*").alias("route_runs"))
    return (
        top_n_per_key(runs, ["route_id"], [sample_hash, *RUN_KEY], sample_size, "draw")
        .drop("draw")
        .join(run_counts, "route_id")
        .withColumn("estimate", avg("run_delay").over(Window.partitionBy("route_id")))
    )
