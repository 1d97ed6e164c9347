"""Intermediate results in the cluster's shared storage, where they survive executor loss."""

import atexit
import re
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stancetide.sources.folders import Folder, OwnFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_folders_to_clean_up: ContextVar[list[OwnFolder]] = ContextVar("steps_to_free")


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named in `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then gets a folder that lasts for the run.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors reach"
            )
        path = tempfile.mkdtemp(prefix="stancetide-")
        atexit.register(shutil.rmtree, path, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def new_scratch_folder(spark: SparkSession, purpose: str) -> OwnFolder:
    """Return a new unique path in the shared folder."""
    app_folder = (
        get_shared_folder(spark) / f"stancetide-{spark.sparkContext.applicationId}"
    )
    return app_folder.fresh(purpose)


@contextmanager
def temporary_steps() -> Iterator[None]:
    """Delete the results materialised inside a `with` block when the block exits."""
    folders: list[OwnFolder] = []
    token = _folders_to_clean_up.set(folders)
    try:
        yield
    finally:
        _folders_to_clean_up.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint an aggregate so that it can be reused without recomputation."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, folder: Folder) -> DataFrame:
    """Write `rows` to a new Parquet folder and return a DataFrame that reads from it."""
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a large result once and read it back from Parquet.

    Unlike a checkpoint, this allows column pruning and gives Catalyst accurate size statistics.
    """
    folder = new_scratch_folder(rows.sparkSession, "step")
    _folders_to_clean_up.get([]).append(folder)
    return store(rows, folder)


def materialize_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialise `rows` and count those matching a SQL condition in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.count_if(F.expr(condition)).alias("rows"))
    )
    return materialized_df, observation.get["rows"]
