"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Intermediate results are written there as Parquet, so they outlive any executor, and the
optimiser sees their true size when it chooses between a broadcast and a shuffle.
"""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from kerbtime.filesystem import Folder

_PROCESS_FOLDER = f"kerbtime-{uuid.uuid4().hex}"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="kerbtime-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under this process's scratch directory."""
    return (
        f"{get_checkpoint_folder(spark)}/{_PROCESS_FOLDER}/{label}-{uuid.uuid4().hex}"
    )


def delete_scratch_folder(spark: SparkSession) -> None:
    """Delete this process's scratch directory, including all results under `new_folder` paths."""
    Folder(spark, get_checkpoint_folder(spark)).remove(_PROCESS_FOLDER)


def _write_and_read_back(
    rows: DataFrame,
    path: str,
    compression: str | None = None,
    options: Mapping | None = None,
) -> DataFrame:
    rows.write.options(**(options or {})).parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to scratch storage and return a scan of the result, truncating the lineage."""
    return _write_and_read_back(rows, new_folder(rows.sparkSession, label))


@contextmanager
def temporarily_materialized(
    rows: DataFrame,
    label: str,
    compression: str | None = None,
    options: Mapping | None = None,
) -> Iterator[DataFrame]:
    """Materialize `rows` and delete the files on exit, so long-running streams do not leak them."""
    path = new_folder(rows.sparkSession, label)
    try:
        yield _write_and_read_back(rows, path, compression, options)
    finally:
        parent, name = path.rsplit("/", 1)
        Folder(rows.sparkSession, parent).remove(name)


def materialize_with_metric(
    rows: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, float]:
    """Materialize `rows` and compute an aggregate `metric` (0 if null) in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, metric.alias("value")), label)
    return materialized, observation.get["value"] or 0
