"""Materialize intermediate tables in the cluster's shared folder, so that completed work survives executor loss."""

import functools
import tempfile
import weakref

from pyspark.sql import DataFrame, SparkSession

from giftatlas.sources.files import ManagedFolder
from giftatlas.tuning import overridden

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Without this, Spark keeps a finished query's shuffle files until the driver next runs garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_materialized_folders: "weakref.WeakKeyDictionary[DataFrame, OwnFolder]" = (
    weakref.WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder accessible to all executors. It must be configured unless the session is local."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


@functools.cache
def _get_run_folder(spark: SparkSession, parent: str) -> str:
    folder = ManagedFolder(spark, parent, "giftatlas")
    folder.remove_at_exit()
    return folder.path


def _new_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    return ManagedFolder(spark, _get_run_folder(spark, get_shared_folder(spark)), label)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in the shared folder. Its contents are deleted when the application exits."""
    return _new_scratch_folder(spark, label).path


def materialize(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to the shared folder as Parquet and read it back.

    This truncates the lineage, frees upstream shuffle files, and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    folder = _new_scratch_folder(spark, label)
    with overridden(spark, SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(folder.path, compression=compression)
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. Call only once they are no longer needed.

    Any other DataFrame is ignored, including one derived from a materialized DataFrame.
    """
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.remove()


def materialize_and_aggregate(df: DataFrame, label: str, *aggregates: str) -> tuple:
    """Materialize ``df`` and return it, followed by the value of each SQL aggregate over its rows."""
    materialized_df = materialize(df, label)
    return materialized_df, *materialized_df.selectExpr(*aggregates).first()
