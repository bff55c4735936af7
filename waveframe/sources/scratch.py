"""Intermediate tables in the cluster's shared checkpoint folder, where they survive executor loss.

The library only ever deletes uniquely named folders like these, created during the same run.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from waveframe.session import rebind_to_session, with_small_arrow_batches
from waveframe.sources.filesystem import TemporaryFolder

_PARQUET_OPTIONS = {
    # Computed values rarely repeat, so dictionary encoding only adds overhead.
    "parquet.enable.dictionary": "false",
    # Spark reads thousands of rows per batch regardless of array length, but a batch never spans row groups.
    "parquet.block.size": str(1 << 24),
    "parquet.page.size.row.check.min": "4",
}

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder under ``spark.checkpoint.dir``, kept until the :func:`scratch_scope` or the application ends."""
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark), f"waveframe-{purpose}")
    if scope := _cleanup_stack.get():
        scope.callback(folder.remove)
    return folder.uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders created inside the block on exit. Long-running applications need this cleanup."""
    with ExitStack() as scope:
        scope.callback(_cleanup_stack.reset, _cleanup_stack.set(scope))
        yield


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "error",
    **options: str,
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it. By default this fails if the path exists."""
    df.write.mode(mode).partitionBy(*partition_by).options(
        **_PARQUET_OPTIONS, **options
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(
    df: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a scratch table for reuse. This truncates its lineage and gives the planner its actual size."""
    return write_table(
        df, f"{create_scratch_folder(df.sparkSession, purpose)}/table", partition_by
    )


def materialize_in_small_batches(df: DataFrame, purpose: str) -> DataFrame:
    """Like :func:`materialize`, for a small result computed from many samples.

    Uses small Arrow batches to limit Python memory usage regardless of the session's configuration.
    """
    spark = df.sparkSession
    return rebind_to_session(
        write_table(
            with_small_arrow_batches(df),
            f"{create_scratch_folder(spark, purpose)}/table",
        ),
        spark,
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return Path(tempfile.gettempdir()).as_uri()
    raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
