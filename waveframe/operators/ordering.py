"""Window computations over groups too large for a single window partition.

``Window.partitionBy(record)`` would put an entire long-term record in one task. These helpers apply the window within
blocks of the ordering column and use a second, small window only for values that cross block boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lag,
    lit,
    spark_partition_id,
    struct,
)

from waveframe.functions.columns import floor_div
from waveframe.sources.scratch import materialize
from waveframe.tuning import get_tuning_config


def with_row_number(
    df: DataFrame, keys: Sequence[str], index: str, name: str
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group, ordered by the integer column ``index``."""
    return sum_before(df, keys, index, lit(1), name)


def sum_before(
    df: DataFrame,
    keys: Sequence[str],
    index: str,
    term: Column,
    name: str,
    block: Column | None = None,
) -> DataFrame:
    """Add the running sum of ``term`` over the group's preceding rows, ordered by ``index``.

    ``block`` must be non-decreasing in ``index``; it is optional for an integer index.
    """
    block = _index_block(df, index) if block is None else block
    return _sum_partial_aggregates(
        _aggregate_preceding(df, keys, block, [index], F.sum, term), name
    )


def max_before(
    df: DataFrame, keys: Sequence[str], index: str, term: Column, name: str
) -> DataFrame:
    """Add the running maximum of ``term`` over the group's preceding rows, ordered by the integer column ``index``."""
    partials = _aggregate_preceding(
        df, keys, _index_block(df, index), [index], F.max, term
    )
    return partials.withColumn(name, greatest("_within", "_earlier")).drop(
        "_within", "_earlier"
    )


def with_sorted_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], name: str
) -> DataFrame:
    """Add zero-based row numbers within each group using a distributed sort. ``order_by`` can be any total order."""
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    # Range boundaries come from a random sample, so materialize the result to keep them stable across reads.
    partitioned = materialize(partitioned, "ranges")
    partials = _aggregate_preceding(
        partitioned, keys, col("_range"), order_by, F.sum, lit(1)
    )
    return _sum_partial_aggregates(partials, name).drop("_range")


def with_lookback_columns(
    df: DataFrame,
    keys: Sequence[str],
    index: str,
    lookback_rows: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns that read at most ``lookback_rows`` preceding rows, ordered by the integer column ``index``.

    Most rows depend only on their own block. The first rows of each block are instead computed in a second window
    over the first and last rows of all blocks.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(index)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number = F.row_number().over(block_window)
    flagged = df.withColumn("_block", _index_block(df, index)).withColumns(
        {
            "_head": row_number <= lookback_rows,
            "_tail": row_number > count("*").over(full_block_window) - lookback_rows,
        }
    )
    interior_rows = flagged.withColumns(build_columns(block_window)).filter("NOT _head")
    head_rows = (
        flagged.filter("_head OR _tail")
        .withColumns(build_columns(Window.partitionBy(*keys).orderBy(index)))
        .filter("_head")
    )
    return interior_rows.unionByName(head_rows).drop("_block", "_head", "_tail")


def with_lag(
    df: DataFrame, keys: Sequence[str], index: str, column: str, name: str
) -> DataFrame:
    """Add the value of ``column`` from the group's previous row, ordered by the integer column ``index``."""
    return with_lookback_columns(
        df, keys, index, 1, lambda window: {name: lag(column).over(window)}
    )


def _index_block(df: DataFrame, index: str) -> Column:
    return floor_div(index, get_tuning_config(df).window_rows)


def _sum_partial_aggregates(partials: DataFrame, name: str) -> DataFrame:
    return partials.selectExpr(
        "* EXCEPT (_within, _earlier)",
        f"coalesce(_within, 0) + coalesce(_earlier, 0) AS {name}",
    )


def _aggregate_preceding(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    aggregate: Callable[[Column | str], Column],
    term: Column,
) -> DataFrame:
    """Aggregate ``term`` over preceding rows in the same block (``_within``) and all prior blocks (``_earlier``)."""
    # Wrap the keys in a struct to make the join null-safe.
    blocked = df.withColumn("_block", struct(*keys, block.alias("_number")))
    group_keys = [f"_block.{key}" for key in keys]
    preceding_blocks = (
        Window.partitionBy(group_keys)
        .orderBy("_block._number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy("_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_totals = blocked.groupBy("_block").agg(aggregate(term).alias("total"))
    block_prefixes = block_totals.select(
        "_block", aggregate("total").over(preceding_blocks).alias("_earlier")
    )
    local_prefixes = blocked.withColumn("_within", aggregate(term).over(preceding_rows))
    return local_prefixes.join(block_prefixes.hint("merge"), "_block").drop("_block")
