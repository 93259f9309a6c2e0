"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources import folders

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class ScratchFolder:
    """A uniquely named temporary directory, deleted by ``discard`` or when its ``with`` block exits.

    Otherwise it is deleted when the enclosing ``scratch_scope`` exits or, if there is none, at application exit.
    Tables are written with the given Parquet ``options``.
    """

    def __init__(
        self, spark: SparkSession, label: str, options: Mapping[str, str] | None = None
    ) -> None:
        self._options = options
        self.path = f"{_get_scratch_root(spark)}/panelcast-{label}-{uuid.uuid4().hex}"
        self._file_system, self._made = folders.resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._made)
        self._file_system.deleteOnExit(self._made)
        if scope := _current_scope.get():
            scope.callback(self.discard)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.discard()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in this directory. The result is readable until the directory is deleted."""
        return write_and_read_parquet(
            df, f"{self.path}/{uuid.uuid4().hex}", self._options
        )

    def discard(self) -> None:
        self._file_system.cancelDeleteOnExit(self._made)
        self._file_system.delete(self._made, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in this block on exit. Results must be written elsewhere first."""
    with ExitStack() as stack:
        stack.callback(_current_scope.reset, _current_scope.set(stack))
        yield


def write_and_read_parquet(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any previous attempt, and read it back."""
    df.write.mode("overwrite").options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table so it can be reused without recomputation.

    Unlike a cache or a checkpoint, a Parquet table allows column pruning on each read, and gives
    the planner accurate size statistics for choosing between a broadcast and a shuffle.
    """
    return write_and_read_parquet(df, ScratchFolder(df.sparkSession, label).path)


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to ``hadoop.tmp.dir`` on the default file system."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        file_system, path = folders.resolve_hadoop_path(
            spark, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir")
        )
        root = file_system.makeQualified(path).toString()
        if root.startswith("file:") and not re.fullmatch(
            r"local(\[.*\])?", spark.sparkContext.master
        ):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
    return root.rstrip("/")
