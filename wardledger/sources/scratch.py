"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Whatever a job must not recompute is kept there, so it outlives the loss of any executor.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wardledger.sources.files import join_path, resolve_hadoop_path, make_folder

_RUN_FOLDER: ContextVar[str | None] = ContextVar("run_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to the SQL warehouse in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return join_path(spark.conf.get("spark.sql.warehouse.dir"), "wardledger-scratch")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named scratch folder."""
    folder = _unused_path(shared_folder(spark), purpose)
    make_folder(spark, folder)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch folder and delete it on exit."""
    folder = new_folder(spark, purpose)
    try:
        yield folder
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def tidy_run(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables materialized by jobs run inside the block.

    The jobs' DataFrames read from those tables, so results must be written or collected inside the block.
    Jobs that other threads run on the same session are not affected.
    """
    with temporary_folder(spark, "run") as folder:
        token = _RUN_FOLDER.set(folder)
        try:
            yield
        finally:
            _RUN_FOLDER.reset(token)


def materialize(rows: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read it back, truncating the lineage to avoid recomputation.

    Unlike a checkpoint, the table has size statistics and supports column pruning, which helps Spark
    optimize downstream plans. It is written under ``folder`` if given. Otherwise it is deleted when the
    enclosing `tidy_run` exits, or left in the shared folder if there is none.
    """
    spark = rows.sparkSession
    path = _unused_path(folder or _RUN_FOLDER.get() or shared_folder(spark), name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _unused_path(parent: str, purpose: str) -> str:
    return join_path(parent, f"wardledger-{purpose}-{uuid.uuid4().hex}")
