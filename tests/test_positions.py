import random

from tests.conftest import configured
from waveframe.operators.positions import explode_existing_pages


def test_ranges_of_any_length_match_only_overlapping_pages(spark):
    rng = random.Random(0)
    pages = [
        (record_id, page)
        for record_id in (1, 2)
        for page in [*rng.sample(range(-99, 99), 60), 1 << 40, (1 << 61) - 1]
    ]
    starts = [rng.randrange(-500, 500) for _ in range(80)]
    ranges = {
        (1, start, start + rng.randrange(1 << rng.randrange(12))) for start in starts
    }
    ranges |= {(2, 1, (1 << 63) - 1), (2, 1 - (1 << 63), -1), (3, 0, 10)}
    runs_df = spark.createDataFrame(2 * pages, "record_id bigint, page bigint")
    ranges_df = spark.createDataFrame(
        sorted(ranges), "record_id bigint, first_sample bigint, last_sample bigint"
    )
    with configured(spark, {"spark.waveframe.page_samples": 4}):
        actual = (
            explode_existing_pages(ranges_df, runs_df)
            .select(*ranges_df.columns, "page")
            .collect()
        )
    expected = [
        (record_id, first, last, page)
        for record_id, first, last in ranges
        for page_record_id, page in pages
        if page_record_id == record_id and first // 4 <= page <= last // 4
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)
