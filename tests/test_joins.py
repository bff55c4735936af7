import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tests.conftest import configured
from waveframe.operators.joins import bloom_prefilter
from waveframe.tuning import CONF_PREFIX, TuningConfig


@pytest.mark.parametrize("limit", [1 << 23, TuningConfig.broadcast_bytes])
def test_dense_bloom_filter_fits_broadcast_limit_without_false_negatives(spark, limit):
    n_keys = 5_000_000
    with configured(
        spark,
        {
            CONF_PREFIX + "broadcast_bytes": limit,
            "spark.sql.maxBroadcastTableSize": limit,
        },
    ):
        filtered_df = bloom_prefilter(
            spark.range(2 * n_keys), spark.range(n_keys), "id"
        )
        counts = dict(filtered_df.groupBy(col("id") < n_keys).count().collect())
    assert counts[True] == n_keys
    assert counts[False] < 0.3 * n_keys


def test_sparse_bloom_filter_is_compact_and_matches_semi_join_on_hash_slot(spark):
    df = spark.range(500_000)
    keys_df = spark.range(0, 500_000, 2)
    n_bits = 1 << 27
    with configured(spark, {"spark.sql.maxBroadcastTableSize": 1 << 23}):
        result = bloom_prefilter(df, keys_df, "id", n_bits).toArrow()
    slot = pmod(xxhash64("id"), lit(n_bits)).alias("slot")
    expected = (
        df.select("id", slot)
        .join(keys_df.select(slot), "slot", "semi")
        .select("id")
        .toArrow()
    )
    assert result.sort_by("id") == expected.sort_by("id")


def test_bloom_filter_handles_mismatched_key_types_and_null_keys(spark):
    df = spark.createDataFrame([(1,), (-2,), (3,), (None,)], "key bigint")
    keys_df = spark.createDataFrame([(1,), (-2,), (None,)], "key int")
    assert {key for (key,) in bloom_prefilter(df, keys_df, "key").collect()} == {
        1,
        -2,
        None,
    }
    assert bloom_prefilter(df, keys_df.limit(0), "key").isEmpty()
