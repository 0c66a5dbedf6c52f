"""k-means clustering with multiple restarts that share each pass over the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    log,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from kerbtime.functions import array_literal

Centres = list[list[float]]


def _nearest_centre_and_cost(point: Column, centres: Column) -> Column:
    """Return a struct with the nearest centre's squared distance (`cost`) and `index`."""

    def squared_distance(centre: Column) -> Column:
        squared_diffs = zip_with(point, centre, lambda a, b: (a - b) * (a - b))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    def build_candidate(centre: Column, index: Column) -> Column:
        return struct(squared_distance(centre).alias("cost"), index.alias("index"))

    return array_min(transform(centres, build_candidate))


def nearest_centre(feature_cols: Sequence[str], centres: Centres) -> Column:
    """Return the index of the centre nearest to each row's feature vector."""
    return _nearest_centre_and_cost(
        array(*feature_cols), array_literal(centres, "array<double>")
    )["index"]


def fit_centres(
    df: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    num_restarts: int = 48,
    max_iterations: int = 30,
    tolerance: float = 1e-3,
) -> Centres:
    """Fit k-means and return the best restart's `k` centres, or one per distinct point if fewer.

    A single run often converges to a poor local optimum when there are outliers, so each restart
    is initialised independently with k-means++ and refined with Lloyd's algorithm. All restarts
    share one aggregation, and only their centres are collected to the driver. Every returned
    centre has at least one row assigned to it.
    """
    points = df.select(array(*feature_cols).alias("point"))

    def assign_clusters(models: dict[int, Centres]) -> DataFrame:
        entries = [
            {"restart": restart, "centres": centres}
            for restart, centres in models.items()
        ]
        models_literal = array_literal(
            entries, "struct<restart: int, centres: array<array<double>>>"
        )
        return (
            points.select("point", inline(models_literal))
            .withColumn(
                "nearest", _nearest_centre_and_cost(col("point"), col("centres"))
            )
            .select("restart", "point", "nearest.*")
        )

    # Weighted sampling: minimising Exp(1) / cost picks a point with probability proportional to cost.
    models: dict[int, Centres] = {restart: [] for restart in range(num_restarts)}
    for step in range(k):
        uniform = (pmod(xxhash64("point", "restart", lit(step)), 2**52) + 0.5) / 2**52
        sampling_key = try_divide(-log(uniform), coalesce("cost", lit(1.0)))
        new_centres = (
            assign_clusters(models)
            .groupBy("restart")
            .agg(min_by("point", sampling_key).alias("point"))
        )
        for restart, point in new_centres.dropna().collect():
            models[restart].append(point)

    num_centres = len(models[0])
    best_cost, best_centres = float("inf"), models[0]
    for _ in range(max_iterations if num_centres == k else 0):
        mean = array(*(avg(col("point")[axis]) for axis in range(len(feature_cols))))
        fits = (
            assign_clusters(models)
            .groupBy("restart", "index")
            .agg(mean.alias("mean"), F.sum("cost").alias("cost"))
            .groupBy("restart")
            .agg(
                sort_array(collect_list("mean")).alias("means"),
                F.sum("cost").alias("cost"),
            )
            .filter(size("means") == k)
            .collect()
        )
        best_fit = min(fits, key=lambda fit: (fit.cost, fit.restart), default=None)
        if best_fit is None or best_fit.cost >= best_cost * (1 - tolerance):
            break
        best_cost = best_fit.cost
        best_centres = models[best_fit.restart]
        models = {fit.restart: fit.means for fit in fits}
    return best_centres
