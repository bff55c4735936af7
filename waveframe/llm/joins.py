"""Salted joins that keep partitions balanced when join keys are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from waveframe.llm.corpus import stored
from waveframe.tuning import get_fan_out_task_count

# Target rows per salt value. Keys with more rows than this are salted.
SALT_ROWS = 256
# Caps the number of salted keys to bound the broadcast. Any other key holds under 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 50_000


def skewed_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup``, which has few rows per key, salting hot keys by a hash of ``salt_cols``.

    ``sizes`` holds the join keys and their exact or estimated row count in ``size``. Without it, ``df`` is read twice.
    """
    if sizes is None:
        sizes = df.groupBy(*keys).agg(count("*").alias("size"))
    n_salts = least(
        ceil(col("size") / SALT_ROWS), lit(4 * get_fan_out_task_count(df))
    ).alias("_salts")
    largest_keys = (
        sizes.filter(col("size") > SALT_ROWS)
        .orderBy(desc("size"))
        .limit(MAX_SALTED_KEYS)
    )
    hot_keys = largest_keys.select(*keys, n_salts).toArrow()
    if not len(hot_keys):
        return df.join(lookup, list(keys), how)

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.join(
            broadcast(df.sparkSession.createDataFrame(hot_keys)), list(keys), "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_salts")

    salt_count = coalesce("_salts", lit(1))
    left = add_salt(df, pmod(xxhash64(*salt_cols), salt_count))
    right = add_salt(lookup, explode(sequence(lit(0), salt_count - 1)))
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def filter_duplicate_groups(
    df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the rows with duplicate ``keys``, along with the ``size`` and ``aggregates`` of their group."""
    groups = stored(
        df.groupBy(*keys).agg(count("*").alias("size"), *aggregates).filter("size > 1"),
        "groups",
    )
    return skewed_join(df, groups, keys, salt_cols, sizes=groups)
