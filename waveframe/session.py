"""SparkSession configuration tuned for these jobs. Results do not depend on these settings."""

import uuid
from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Artifact isolation makes Spark start new Python workers and recompile all generated code for each session.
# This library adds no session artifacts, so it does not need isolation.
_SHARED_WORKER_CONF = {"spark.sql.artifact.isolation.enabled": "false"}

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

SESSION_CONF = {
    **_SHARED_WORKER_CONF,
    # Rows contain long arrays; small batches let the JVM and Python run concurrently instead of blocking each other.
    ARROW_BATCH_BYTES_KEY: str(1 << 23),
    # A single job has more distinct stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    return SparkSession.builder.appName("waveframe").config(map=SESSION_CONF)


def create_isolated_session(
    spark: SparkSession, conf_overrides: Mapping[str, str | int]
) -> SparkSession:
    """Create a session from a snapshot of ``spark``'s current configuration, with ``conf_overrides`` applied.

    These sessions share Python workers, so a streaming query can create one per micro-batch.
    """
    session = spark.newSession()
    inherited_conf = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for key, value in {
        **inherited_conf,
        **_SHARED_WORKER_CONF,
        **conf_overrides,
    }.items():
        # A builder can leave application-level configs on a session, where they have no effect and cannot be set.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session


def rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind the plan of ``df`` to ``session``. File scans are still partitioned by the session that created them."""
    view_name = f"plan_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Rebind ``df`` to a session with a small Arrow batch size, unless a size is already configured.

    Rows with long arrays fill Spark's much larger default batches, and each Python operator in each running task
    holds several batches in memory.
    """
    spark = df.sparkSession
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is not None:
        return df
    return rebind_to_session(
        df,
        create_isolated_session(
            spark, {ARROW_BATCH_BYTES_KEY: SESSION_CONF[ARROW_BATCH_BYTES_KEY]}
        ),
    )
