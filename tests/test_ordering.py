"""Compare the block-wise helpers with standard window functions and NumPy."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, lag, lit, row_number

from tests.compare import assert_same_rows
from tests.conftest import configured
from waveframe.operators import ordering
from waveframe.operators.quantiles import exact_median, pointwise_percentiles

pytestmark = pytest.mark.usefixtures("tiny_units")


@pytest.fixture(scope="module")
def rows(spark):
    """Build groups (one with a null key) with dense, sparse, negative and extreme indexes and long runs of nulls."""
    rng = np.random.default_rng(1)
    indexes = {
        1: range(-20, 60),
        2: [-(2**63), -9, 0, 7, 8, 900, 2**63 - 1],
        3: [5],
        None: range(0, 90, 3),
    }
    data = [
        (key, index, None if 8 <= index < 30 else int(rng.integers(-9, 9)))
        for key in indexes
        for index in indexes[key]
    ]
    return spark.createDataFrame(data, "key int, idx long, value long")


@pytest.mark.parametrize(
    ("helper", "plain"),
    [
        (ordering.sum_before, "coalesce(sum(value) OVER ({}), 0)"),
        (ordering.max_before, "max(value) OVER ({})"),
    ],
)
def test_aggregates_over_preceding_rows(rows, helper, plain):
    window_spec = (
        "PARTITION BY key ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    expected = rows.withColumn("result", expr(plain.format(window_spec)))
    assert_same_rows(
        helper(rows, ["key"], "idx", col("value"), "result").toArrow(),
        expected.toArrow(),
    )


@pytest.mark.parametrize("reach", [1, 3, 20])
def test_lookback_spans_any_number_of_blocks(rows, reach):
    def build_columns(window):
        return {
            "lag": lag("value", reach).over(window),
            "sum": F.sum("value").over(window.rowsBetween(-reach, 0)),
        }

    expected = rows.withColumns(build_columns(Window.partitionBy("key").orderBy("idx")))
    assert_same_rows(
        ordering.with_lookback_columns(
            rows, ["key"], "idx", reach, build_columns
        ).toArrow(),
        expected.toArrow(),
    )


def test_sorted_row_number_matches_window_row_number(spark, rows):
    order = [desc("value"), asc("idx")]
    expected = rows.withColumn(
        "place",
        row_number().over(Window.partitionBy("key").orderBy(order)).cast("long") - 1,
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            ordering.with_sorted_row_number(rows, ["key"], order, "place").toArrow(),
            expected.toArrow(),
        )


def test_exact_median_matches_numpy(spark):
    rng = np.random.default_rng(2)
    groups = [
        [3.0],
        [0.0, 0.0],
        [0.0, 1e300],
        [1.0, 1.0, 1.0, 2.0],
        [1.0, 1.0, 2.0, 2.0],
        [5e-324, 0.0, 7.0],
    ]
    groups += [
        rng.exponential(size=1000),
        rng.exponential(size=1001),
        1 + 1e-15 * np.arange(500),
    ]
    chunks = [
        (key, 7 * i, np.array(values)[i::3].tolist())
        for key, values in enumerate(groups)
        for i in range(3)
    ]
    packed_df = spark.createDataFrame(chunks, "key int, idx int, sizes array<double>")
    medians = dict(exact_median(packed_df, ["key"], "idx", "sizes").collect())
    assert medians == {key: np.median(values) for key, values in enumerate(groups)}


@pytest.mark.parametrize("max_rows", [30_000, 2_000_000])
def test_pointwise_percentiles_stay_within_one_percent_of_rank(spark, max_rows):
    size = 30_000

    def to_shapes(df):
        return df.withColumn(
            "shape", expr(f"array(double(id), double(id * 7919 % {size}))")
        )

    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10_000}):
        ids_df = spark.range(size).withColumn("key", lit("all"))
        percentiles = pointwise_percentiles(
            ids_df, ["key"], ["id"], to_shapes, [5, 50, 95], max_rows
        ).collect()
    assert len(percentiles) == 6
    assert all(
        row["count"] == size and abs(row.value / size - row.pct / 100) < 0.01
        for row in percentiles
    )
