"""Working folders inside the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. That cuts their lineage, survives the loss of
any executor and gives the planner their real size.
"""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from crowdtone.session import is_local
from crowdtone.storage import files


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="crowdtone-"))
    return sc.getCheckpointDir()


def unique_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid4().hex}"


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Provide a temporary folder for an iterative job's intermediate results, removed on exit."""
    return files.temporary_folder(spark, get_checkpoint_folder(spark))


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``rows`` in a new subfolder of ``folder`` (default: the checkpoint folder)."""
    return write_and_read(
        rows, f"{folder or get_checkpoint_folder(rows.sparkSession)}/step-{uuid4().hex}"
    )


def materialize_with_metrics(
    rows: DataFrame, folder: str, *metrics: Column
) -> tuple[DataFrame, list]:
    """Materialize ``rows``, which must be non-empty, and compute ``metrics`` in the same pass."""
    observation = Observation()
    aliased_metrics = (metric.alias(f"total{i}") for i, metric in enumerate(metrics))
    materialized = materialize(rows.observe(observation, *aliased_metrics), folder)
    return materialized, list(observation.get.values())


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a scratch folder that is removed on exit."""
    with scratch_folder(rows.sparkSession) as scratch:
        yield materialize(rows, scratch)
