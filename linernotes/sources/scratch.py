"""Scratch space shared by all executors, and lineage truncation that survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from linernotes.sources.files import FileSystem

Kept = TypeVar("Kept")

_staged_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_folder(spark: SparkSession) -> str:
    """The application's own folder beneath ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder for as long as the process lives.
    On a cluster the setting is required, because the other machines could not see such a folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(configured_dir or _get_temporary_folder())
    return context.getCheckpointDir()


def _get_temporary_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="linernotes-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def resolve_output_folder(spark: SparkSession, output: str | None, prefix: str) -> str:
    """Return a job's output directory: ``output`` if given, otherwise a new scratch path."""
    return str(output).rstrip("/") if output else new_scratch_path(spark, prefix)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the scratch directory. Intended for reused aggregates."""
    get_scratch_folder(df.sparkSession)
    return df.checkpoint()


def materialize_locally(df: DataFrame) -> DataFrame:
    """Collect ``df`` into a local relation. Only for small, bounded data, like a row per column."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the scratch directory and read it back.

    Unlike a checkpoint, a staged table supports column pruning and gives the optimizer accurate
    size statistics, which keeps the size estimates of an iterative job from compounding.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    df.write.parquet(path)
    staged_df = spark.read.schema(df.schema).parquet(path)
    _staged_folders[staged_df] = path
    return staged_df


def release_staged(*staged_dfs: DataFrame) -> None:
    """Delete the files of DataFrames returned by ``stage``. They must not be read afterwards.

    Other DataFrames are ignored, so only directories created by this process are deleted.
    """
    for df in staged_dfs:
        if path := _staged_folders.pop(df, None):
            FileSystem(df.sparkSession, path).remove(path)


def materialize_with_metrics(
    materialize: Callable[[DataFrame], Kept], df: DataFrame, **metrics: Column
) -> tuple[Kept, dict]:
    """Run ``materialize`` (e.g. ``checkpoint`` or ``stage``) on ``df`` and observe ``metrics``.

    Returns the result of ``materialize`` and the value of each metric, computed in the same pass.
    """
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_exprs)), observation.get
