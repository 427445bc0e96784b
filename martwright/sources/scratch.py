"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from martwright.session import is_local
from martwright.sources.files import NO_SUCCESS_FILE_OPTIONS, Folder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory, deleted when the enclosing `scratch_scope` ends or, without one, on shutdown."""
    scope = _scope.get()
    parent = Folder(spark, scope or get_scratch_root(spark))
    name = parent.claim(f"martwright-{purpose}-")
    path = parent.make(name)
    if scope is None:
        parent.remove(name, at_exit=True)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so it does not accumulate during streams and long backfills.

    Nested scopes defer cleanup to the outermost scope.
    """
    if _scope.get():
        yield
        return
    parent = Folder(spark, get_scratch_root(spark))
    name = parent.claim("martwright-scope-")
    token = _scope.set(parent / name)
    try:
        yield
    finally:
        _scope.reset(token)
        parent.remove(name)


def materialize(
    rows: DataFrame,
    spark: SparkSession | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, using its own session by default.

    This truncates the lineage, freezes partition-dependent values, and gives later joins accurate size statistics.
    `options` are passed to the Parquet writer.
    """
    spark = spark or rows.sparkSession
    path = create_scratch_folder(spark, "rows")
    rows.write.options(
        **NO_SUCCESS_FILE_OPTIONS, **(options or {}), compression="zstd"
    ).mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
