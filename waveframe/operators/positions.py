"""Look up samples by ``sample_idx``, as annotations do, rather than by time.

Chunks are split into *runs* of consecutive positions within one *page*. A sample is addressed by its offset in a run,
so point lookups and interval joins become an equi-join on the page followed by an array access.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    explode,
    expr,
    length,
    sequence,
    shiftright,
)

from waveframe.functions.arrow import map_groups, map_rows, run_bounds
from waveframe.functions.columns import floor_div
from waveframe.model import SERIES_KEYS
from waveframe.operators.series import array_slice_sql
from waveframe.tuning import get_tuning_config

PAGE_KEYS = ["record_id", "page"]
RUN_COLUMNS = ["run_first", "run_last"]
RANGE_COLUMNS = ["first_sample", "last_sample"]
RUN_KEY_SCHEMA = "page bigint, run_first bigint, run_last bigint"
RUN_SCHEMA = f"{RUN_KEY_SCHEMA}, time_s array<double>, voltage array<double>"

_MAX_POSITION = 2**63 - 1


def build_sample_runs(chunks: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Split clean chunks into runs, each spanning ``run_first`` to ``run_last``."""
    return map_rows(
        chunks,
        partial(split_runs, page_samples=get_tuning_config(chunks).page_samples),
        RUN_SCHEMA,
        [*SERIES_KEYS, *keep],
    )


def split_runs(sample_idx, time_s, voltage, *, page_samples):
    """Kernel that splits one chunk into runs."""
    for run_key, run_slice in find_runs(sample_idx, page_samples):
        yield *run_key, time_s[run_slice], voltage[run_slice]


def find_runs(
    sample_idx: np.ndarray, page_samples: int
) -> Iterator[tuple[tuple[int, int, int], slice]]:
    """Yield ``(page, run_first, run_last)`` and the slice for each run in ``sample_idx``. For use in kernels."""
    pages = sample_idx // page_samples
    for begin, end in pairwise(
        run_bounds(pages, sample_idx - np.arange(len(sample_idx))).tolist()
    ):
        yield (
            int(pages[begin]),
            int(sample_idx[begin]),
            int(sample_idx[end - 1]),
        ), slice(begin, end)


def page_index(df: DataFrame, position: str) -> Column:
    return floor_div(position, get_tuning_config(df).page_samples)


def with_sample_range(annotations: DataFrame) -> DataFrame:
    """Add each annotation's sample range, ``r_idx < sample_idx <= r_idx + rr``, and drop rows where it is empty."""
    return annotations.filter(f"r_idx < {_MAX_POSITION} AND rr > 0").selectExpr(
        "*",
        "try_add(r_idx, 1) AS first_sample",
        f"coalesce(try_add(r_idx, rr), {_MAX_POSITION}) AS last_sample",
    )


def explode_pages(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per ``page`` it overlaps. Ranges must be of bounded length."""
    return ranges.withColumn(
        "page",
        explode(sequence(*(page_index(ranges, bound) for bound in RANGE_COLUMNS))),
    )


def explode_existing_pages(ranges: DataFrame, runs: DataFrame) -> DataFrame:
    """Like :func:`explode_pages`, but for ranges of any length, which may span far more pages than exist in ``runs``.

    A range of up to ``2^level`` pages fits in two aligned cells of that size and is joined only to the pages in them.
    """

    def cell_index(page: Column) -> Column:
        return call_function("shiftright", page, col("_level"))

    first_page, last_page = (page_index(runs, bound) for bound in RANGE_COLUMNS)
    ranges = ranges.withColumn("_level", length(F.bin(last_page - first_page)))
    levels = ranges.select("record_id", "_level").distinct()
    pages = (
        runs.select(PAGE_KEYS)
        .distinct()
        .join(levels, "record_id")
        .withColumn("_cell", cell_index(col("page")))
    )
    cells = ranges.withColumn(
        "_cell", explode(sequence(cell_index(first_page), cell_index(last_page)))
    )
    candidates = pages.join(cells, ["record_id", "_level", "_cell"]).drop(
        "_level", "_cell"
    )
    return candidates.filter(col("page").between(first_page, last_page))


def join_overlapping_ranges(
    runs: DataFrame, paged_ranges: DataFrame, broadcast: bool = False
) -> DataFrame:
    """Join ranges to the runs they overlap, adding the intersection bounds ``low`` and ``high``.

    Set ``broadcast`` only if the ranges are known to be small.
    """
    joined = paged_ranges.hint("broadcast" if broadcast else "merge").join(
        runs, PAGE_KEYS
    )
    overlap_bounds = [
        "greatest(run_first, first_sample) AS low",
        "least(run_last, last_sample) AS high",
    ]
    return joined.selectExpr("*", *overlap_bounds).filter("low <= high")


def cut_overlap(array: str) -> str:
    """Return SQL that slices a run's array to the overlap found by :func:`join_overlapping_ranges`."""
    return array_slice_sql(array, "low - run_first", "high - low + 1")


def lookup_annotation_times(runs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Return one row per annotation and series with a sample at ``r_idx``, adding its ``lead_no`` and ``time_s``."""
    paged = annotations.withColumn("page", page_index(annotations, "r_idx"))
    matched = paged.join(runs.drop("voltage").hint("merge"), PAGE_KEYS).filter(
        "r_idx BETWEEN run_first AND run_last"
    )
    return matched.withColumn(
        "time_s", expr("get(time_s, int(r_idx - run_first))")
    ).drop("page", *RUN_COLUMNS)


def align_leads(runs: DataFrame, margin: int = 0) -> DataFrame:
    """Align both leads into one row per record and page, with the arrays ``time_s``, ``lead1`` and ``lead2``.

    The arrays cover consecutive positions from ``start``, contain NaN for missing samples, and extend up to
    ``margin`` positions into the adjacent pages. ``page_start`` and ``page_end`` are the bounds of the page itself.
    """
    page_size = get_tuning_config(runs).page_samples
    pages = sequence(
        floor_div(f"run_first - {margin}", page_size),
        floor_div(f"run_last + {margin}", page_size),
    )
    slices = (
        runs.withColumn("page", explode(pages))
        .selectExpr(
            "*",
            f"page * {page_size} AS page_start",
            f"page * {page_size} + {page_size - 1} AS page_end",
        )
        .selectExpr("*", f"greatest(run_first, page_start - {margin}) AS low")
        .selectExpr("*", f"least(run_last, page_end + {margin}) AS high")
        .selectExpr(
            "record_id",
            "page_start",
            "page_end",
            "array(lead_no, low, high) AS runs",
            cut_overlap("time_s"),
            cut_overlap("voltage"),
        )
    )
    output_schema = (
        "start bigint, time_s array<double>, lead1 array<double>, lead2 array<double>"
    )
    return map_groups(
        slices,
        ["record_id", "page_start", "page_end"],
        [],
        _align_leads_kernel,
        output_schema,
    )


def bitmap_word_index(position: str) -> Column:
    """Return a position's bitmap ``word`` index. Setting a bit is idempotent, so bitmaps ignore duplicates."""
    return shiftright(position, 6).alias("word")


def bitmap_bit(position: str) -> Column:
    """Return a position's bit mask within the word given by :func:`bitmap_word_index`."""
    return expr(f"shiftleft(1L, int({position} & 63))")


def build_presence_bitmap(signals: DataFrame) -> DataFrame:
    """Build each record's sample bitmap: ``bits`` and ``n_rows`` (including duplicates) per 64-position ``word``."""
    return signals.groupBy("record_id", bitmap_word_index("sample_idx")).agg(
        bit_or(bitmap_bit("sample_idx")).alias("bits"),
        count("*").alias("n_rows"),
        F.min("sample_idx").alias("low"),
        F.max("sample_idx").alias("high"),
    )


def _align_leads_kernel(runs, time_s, voltage):
    lead_no, low, high = runs.reshape(-1, 3).T
    lengths = high - low + 1
    offsets = np.arange(len(time_s)) + np.repeat(
        low - low.min() - (np.cumsum(lengths) - lengths), lengths
    )
    aligned = np.full((3, high.max() - low.min() + 1), np.nan)
    aligned[0, offsets] = time_s
    aligned[np.repeat(lead_no, lengths), offsets] = voltage
    yield low.min(), *aligned
