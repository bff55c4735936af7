"""Input normalization and intermediate table helpers shared by all corpus operators."""

import os
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from waveframe.sources.scratch import materialize

_STEP_SPARK_CONF = {
    # Spark otherwise keeps shuffle files until the driver's next garbage collection, so they accumulate across steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both the JVM and the Python workers retain several times the memory of the largest batch they have processed.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 23),
}

# Below this input size per core, there are too few file splits to use every core.
_BYTES_PER_CORE = 1 << 22


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and malformed UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and :func:`sanitized_text` for every row."""
    return docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))


def deduplicate_by_key(
    rows: DataFrame, key_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per non-null ``key_col``, keeping the row with the greatest ``content_col``.

    Duplicate keys are rare, so keys are counted first. This reads no content and usually avoids shuffling it.
    """
    rows = rows.filter(col(key_col).isNotNull())
    if rows.groupBy(key_col).count().filter("count > 1").isEmpty():
        return rows
    sort_key = struct(content_col, struct("*").cast("string"))
    return (
        rows.groupBy(key_col)
        .agg(max_by(struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores before expensive per-row work. Larger ones are left unchanged."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        rows.repartition(n_cores)
        if estimated_bytes < n_cores * _BYTES_PER_CORE
        else rows
    )


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` in the shared checkpoint directory, using resource-saving defaults for unset configs."""
    conf = rows.sparkSession.conf
    with ExitStack() as stack:
        for key, value in _STEP_SPARK_CONF.items():
            if conf.get(key, None) is None:
                conf.set(key, value)
                stack.callback(conf.unset, key)
        return materialize(rows, purpose)


def total(rows: DataFrame, column: Column | str) -> int:
    """Return the sum of ``column`` over all rows, or 0 if there are none."""
    return rows.agg(F.sum(column)).first()[0] or 0


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic value in [0, 1), so that a retried task draws the same sample."""
    return pmod(xxhash64(*columns), lit(1 << 53)) / float(1 << 53)


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)
