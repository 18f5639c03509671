"""Scratch space for intermediate tables on the cluster's shared storage."""

from __future__ import annotations

import atexit
import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from crashmart.runtime import files


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A session on one machine gets a temporary folder if the setting is absent. On a cluster
    such a folder would be invisible to the other machines, so the setting is required.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_process_temp_folder()


@cache
def _get_process_temp_folder() -> str:
    """Return a temporary folder deleted at process exit, without changing session settings."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="crashmart-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return f"file:{temp_dir.name}"


class ScratchDir:
    """A unique scratch folder under ``parent``, which defaults to the shared folder.

    As a context manager, it deletes the folder on success and keeps it for debugging on
    failure. Otherwise the folder is kept, because a lazily evaluated result may still read
    from it; use ``until_exit`` to delete it when the application exits.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None) -> None:
        self.spark = spark
        self._root = f"{parent or get_shared_folder(spark)}/crashmart-{uuid4().hex}"

    @property
    def root(self) -> str:
        """The path of the scratch folder."""
        return self._root

    def path(self, prefix: str) -> str:
        """Return a unique path in the scratch folder."""
        return f"{self._root}/{prefix}-{uuid4().hex[:12]}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back.

        The stored copy survives executor loss and has size statistics that Spark can use to
        decide whether to broadcast it in joins.
        """
        path = self.path("table")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def until_exit(self) -> ScratchDir:
        """Create the scratch folder and register it for deletion when the application exits."""
        fs, root_path = files.locate(self.spark, self._root)
        fs.mkdirs(root_path)
        fs.deleteOnExit(root_path)
        return self

    def discard(self) -> None:
        """Delete the scratch folder and its contents."""
        fs, root_path = files.locate(self.spark, self._root)
        fs.delete(root_path, True)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        if exc_type is None:
            self.discard()
