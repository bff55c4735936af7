"""Convert sample rows into deduplicated, time-ordered series, packed into chunks.

A *series* is one lead of one record: its rows with finite time and voltage, sorted and deduplicated by time (keeping
the lowest ``sample_idx``). All signal operators use the *packed* form, in which a row is a bounded chunk of a series:

=========================================  ==============================================================
``sample_idx``, ``time_s``, ``voltage``    arrays holding the chunk's samples
``start``, ``t_first``, ``size``           zero-based position and time of the first sample; chunk length
``next_time``, ``next_voltage``            first sample of the next chunk; null in the last chunk
``n_samples``, ``t_start``, ``t_end``      length and time span of the whole series
=========================================  ==============================================================

This lets each chunk be processed independently, so a record of any length can be distributed across the cluster, and
shuffles move a few large rows instead of one row per sample.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    expr,
    get,
    lit,
    min_by,
    when,
    zeroifnull,
)

from waveframe.functions.arrow import (
    Kernel,
    array_columns,
    collect_bounded_lists,
    kernel_inputs,
    map_groups,
    map_rows,
    run_bounds,
    scalar_columns,
)
from waveframe.functions.columns import is_finite
from waveframe.model import LEAD_COLUMNS, SERIES_KEYS
from waveframe.sources.scratch import materialize
from waveframe.tuning import get_tuning_config

SAMPLE_ARRAY_COLUMNS = ["sample_idx", "time_s", "voltage"]
SAMPLE_ARRAYS_SCHEMA = (
    "sample_idx array<bigint>, time_s array<double>, voltage array<double>"
)
CHUNK_LAYOUT_COLUMNS = ["start", "t_first", "size", "next_time", "next_voltage"]
LAYOUT_COLUMNS = [*CHUNK_LAYOUT_COLUMNS, "n_samples", "t_start", "t_end"]

# Per-chunk statistics needed to compute the layout of a series.
CHUNK_SUMMARY_COLUMNS = ["size", "t_first", "t_last", "v_first"]
CHUNK_SUMMARY_SCHEMA = "size bigint, t_first double, t_last double, v_first double"

_MAX_BUCKET = 2**62
_BUCKET_KEY_BYTES = 24


def pack_series(signals: DataFrame, selection: DataFrame | None = None) -> DataFrame:
    """Return the packed series for both leads of every record.

    ``selection``, with one row per record or per series, filters the result and adds its non-key columns to the
    matching chunks. It is joined to the chunk metadata, so the join shuffles no samples. If it is selective, apply
    :func:`~waveframe.operators.records.prefilter_records` to ``signals`` first.
    """
    return map_rows(
        build_raw_chunks(signals, selection), _clean_chunk, SAMPLE_ARRAYS_SCHEMA
    )


def build_raw_chunks(
    signals: DataFrame, selection: DataFrame | None = None
) -> DataFrame:
    """Build chunks like :func:`pack_series`, but leave the arrays uncleaned; :func:`map_blocks` cleans them itself.

    The samples are shuffled once and the shuffle output is read twice: first for the chunk summaries, which determine
    the layout, then for the samples themselves.
    """
    buckets = _gather_buckets(signals)
    join_keys = scalar_columns(buckets)
    layout = compute_chunk_layout(
        map_rows(
            buckets, _summarize_lead_chunks, f"lead_no int, {CHUNK_SUMMARY_SCHEMA}"
        ),
        SERIES_KEYS,
    )
    if selection is not None:
        layout = layout.join(
            selection, [key for key in SERIES_KEYS if key in selection.columns]
        )
    voltage_sql = (
        "CASE lead_no "
        + " ".join(
            f"WHEN {lead_no} THEN {name}" for lead_no, name in LEAD_COLUMNS.items()
        )
        + " END"
    )
    # Spark's size estimates assume one element per array, so without the hint it might broadcast the samples.
    lead_chunks = buckets.join(layout.hint("shuffle_hash"), join_keys).withColumn(
        "voltage", expr(voltage_sql)
    )
    return lead_chunks.drop("bucket", "split", *LEAD_COLUMNS.values())


def build_clean_chunks(signals: DataFrame) -> DataFrame:
    """Build cleaned chunks with their time ``bucket`` and summary, but no layout (see :func:`compute_chunk_layout`)."""
    output_schema = f"lead_no int, {CHUNK_SUMMARY_SCHEMA}, {SAMPLE_ARRAYS_SCHEMA}"
    return map_rows(
        _gather_buckets(signals),
        _build_lead_chunks,
        output_schema,
        ["record_id", "bucket"],
    )


def clean_samples(signals: DataFrame) -> DataFrame:
    """Return one row per sample of every series; cheaper than :func:`unpivot_leads` if positions are not needed."""
    return explode_samples(build_clean_chunks(signals), SERIES_KEYS)


def unpivot_leads(signals: DataFrame) -> DataFrame:
    """Return one row per sample of every series, numbered in time order by ``series_idx``."""
    samples = explode_samples(pack_series(signals), SERIES_KEYS, position="series_idx")
    return samples.select(*SERIES_KEYS, "sample_idx", "series_idx", "time_s", "voltage")


def series_extents(signals: DataFrame) -> DataFrame:
    """Return ``n_samples``, ``t_start`` and ``t_end`` for every series."""
    # Extents depend only on the times at which a lead has a voltage, so substitute constants, which shuffle cheaply.
    presence_markers = {
        name: when(is_finite(name), 0.0) for name in LEAD_COLUMNS.values()
    }
    times = signals.withColumns({"sample_idx": lit(0), **presence_markers})
    summaries = map_rows(
        _gather_buckets(times),
        _summarize_lead_chunks,
        f"lead_no int, {CHUNK_SUMMARY_SCHEMA}",
    )
    return summaries.groupBy(SERIES_KEYS).agg(
        F.sum("size").alias("n_samples"),
        F.min("t_first").alias("t_start"),
        F.max("t_last").alias("t_end"),
    )


def explode_samples(
    packed: DataFrame, keep: Sequence[str], position: str | None = None
) -> DataFrame:
    """Explode all array columns together. ``position`` names a column for ``start`` plus the offset in the chunk."""
    first_array, *other_arrays = array_columns(packed)
    exploded = packed.selectExpr(
        *scalar_columns(packed),
        *other_arrays,
        f"posexplode({first_array}) AS (_place, {first_array})",
    )
    position_exprs = [f"start + _place AS {position}"] if position else []
    return exploded.selectExpr(
        *keep,
        *position_exprs,
        first_array,
        *(f"get({name}, _place) AS {name}" for name in other_arrays),
    )


def time_bucket(df: DataFrame, time: str = "time_s") -> Column:
    """Return the bucket index for a finite time, clamping extreme values to the outermost buckets."""
    # Unlike ``floor`` alone this is non-nullable, so joins on it add no null filter that would prevent exchange reuse.
    return expr(
        f"greatest(least(floor({time} / {get_tuning_config(df).bucket_seconds}D), {_MAX_BUCKET}), -{_MAX_BUCKET})"
    )


def compute_chunk_layout(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the layout from chunk summaries. The window runs over one small row per chunk, not the samples."""
    ordered_window = f"PARTITION BY {', '.join(keys)} ORDER BY t_first"
    unbounded_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return summaries.selectExpr(
        "* EXCEPT (t_last, v_first)",
        f"sum(size) OVER ({ordered_window}) - size AS start",
        f"lead(t_first) OVER ({ordered_window}) AS next_time",
        f"lead(v_first) OVER ({ordered_window}) AS next_voltage",
        f"sum(size) OVER ({unbounded_window}) AS n_samples",
        f"min(t_first) OVER ({unbounded_window}) AS t_start",
        f"max(t_last) OVER ({unbounded_window}) AS t_end",
    )


def attach_chunk_layout(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one packed series per ``keys`` from materialized chunks that include their summary columns."""
    layout = compute_chunk_layout(chunks.select(*keys, *CHUNK_SUMMARY_COLUMNS), keys)
    return chunks.drop("size", "t_last", "v_first").join(
        layout.hint("shuffle_hash"), [*keys, "t_first"]
    )


def map_blocks(
    chunks: DataFrame,
    size: int,
    halo: int,
    kernel: Kernel,
    output_schema: str,
    only: Column | None = None,
) -> DataFrame:
    """Regroup raw or clean chunks into blocks of ``size`` samples and run ``kernel`` on each, with one shuffle.

    A block's ``start`` is a multiple of ``size``. The kernel's first three parameters receive the sample arrays
    from position ``max(0, start - halo)`` up to ``start + size + halo``. ``only`` is a predicate that filters blocks.
    """
    # XOR-encode each index against the previous one; the result compresses far better than the raw indices.
    xor_deltas = expr(
        "transform(sample_idx, (position, i) -> position ^ coalesce(get(sample_idx, i - 1), 0))"
    )
    encoded_chunks = chunks.withColumns(
        {"sample_idx": xor_deltas, "lengths": F.array(F.size("sample_idx"))}
    )

    def apply_kernel(window, lengths, xor_deltas, time_s, voltage, *scalars):
        sample_idx = np.concatenate(
            [
                np.bitwise_xor.accumulate(chunk_deltas)
                for chunk_deltas in np.split(xor_deltas, lengths.cumsum())
            ]
        )
        return kernel(
            *(
                values[window]
                for values in _clean_sample_arrays(sample_idx, time_s, voltage)
            ),
            *scalars,
        )

    return _map_windows(
        encoded_chunks,
        size,
        halo,
        apply_kernel,
        ["lengths", *kernel_inputs(kernel)],
        output_schema,
        only,
    )


def map_voltage_blocks(
    chunks: DataFrame, size: int, halo: int, kernel: Kernel, output_schema: str
) -> DataFrame:
    """Like :func:`map_blocks`, but shuffle only the ``voltage`` array and pass it as the kernel's first argument."""

    def apply_kernel(window, voltage, *scalars):
        return kernel(voltage[window], *scalars)

    voltages = map_rows(chunks, _clean_voltage, "voltage array<double>")
    return _map_windows(
        voltages, size, halo, apply_kernel, kernel_inputs(kernel), output_schema, None
    )


def array_slice_sql(array: str, offset: str, length: str) -> str:
    """Return SQL that slices ``length`` elements of an array column from a zero-based ``offset``, keeping its name."""
    # The optimizer may evaluate this ahead of the filter that removes rows with a negative length.
    return f"slice({array}, int({offset} + 1), int(greatest({length}, 0))) AS {array}"


def append_next_sample(
    time_s: np.ndarray,
    voltage: np.ndarray,
    next_time: float | None,
    next_voltage: float | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Append the next chunk's first sample, if any, for kernels that interpolate across the chunk boundary."""
    if next_time is None:
        return time_s, voltage
    return np.append(time_s, next_time), np.append(voltage, next_voltage)


def _map_windows(
    chunks: DataFrame,
    size: int,
    halo: int,
    kernel: Kernel,
    input_columns: Sequence[str],
    output_schema: str,
    only: Column | None,
) -> DataFrame:
    """Group chunks by block and call ``kernel`` with the slice for the block and its halo, then ``input_columns``."""
    series_columns = [
        name for name in scalar_columns(chunks) if name not in CHUNK_LAYOUT_COLUMNS
    ]
    first_block = f"greatest(start - {halo}, 0) div {size}"
    last_block = f"(least(start + size + {halo}, n_samples) - 1) div {size}"
    block_chunks = chunks.selectExpr(
        *series_columns,
        *array_columns(chunks),
        "start AS chunk_start",
        f"explode(sequence({first_block} * {size}, {last_block} * {size}, {size})) AS start",
    )

    def apply_kernel(chunk_start, start, *values):
        return kernel(
            slice(
                max(start - halo, 0) - chunk_start, start + size + halo - chunk_start
            ),
            *values,
        )

    input_columns = ["chunk_start", "start", *input_columns]
    filtered_chunks = block_chunks if only is None else block_chunks.where(only)
    return map_groups(
        filtered_chunks,
        [*SERIES_KEYS, "start"],
        ["chunk_start"],
        apply_kernel,
        output_schema,
        [*series_columns, "start"],
        input_columns,
    )


def _gather_buckets(signals: DataFrame) -> DataFrame:
    """Collect the rows of each record and time bucket into unordered parallel arrays, with NaN for missing voltages.

    Rows per bucket are counted first, reading only two columns, so that only buckets of bounded size are collected.
    """
    config = get_tuning_config(signals)
    keys = ["record_id", "bucket"]
    value_columns = ["sample_idx", "time_s", *LEAD_COLUMNS.values()]
    rows = signals.where(col("record_id").isNotNull() & is_finite("time_s")).select(
        "record_id",
        time_bucket(signals).alias("bucket"),
        "sample_idx",
        "time_s",
        *(
            expr(f"coalesce({name}, double('NaN')) AS {name}")
            for name in LEAD_COLUMNS.values()
        ),
    )
    agg_exprs = [expr(f"collect_list({name}) AS {name}") for name in value_columns]
    skewed_keys = (
        rows.groupBy(keys)
        .count()
        .where(f"count > {config.crowded_bucket_rows}")
        .select(keys)
    )
    max_broadcast_keys = config.broadcast_bytes // _BUCKET_KEY_BYTES
    collected_keys = skewed_keys.limit(max_broadcast_keys + 1).toArrow()
    if not len(collected_keys):
        return rows.groupBy(keys).agg(*agg_exprs)
    if len(collected_keys) > max_broadcast_keys:
        return _split_buckets(rows)
    skewed_keys = signals.sparkSession.createDataFrame(
        collected_keys.to_pandas(), skewed_keys.schema
    )
    regular_buckets = (
        rows.join(broadcast(skewed_keys), keys, "left_anti")
        .groupBy(keys)
        .agg(*agg_exprs)
    )
    split_buckets = _split_buckets(rows.join(broadcast(skewed_keys), keys, "left_semi"))
    return regular_buckets.withColumn("split", lit(0.0)).unionByName(split_buckets)


def _split_buckets(rows: DataFrame) -> DataFrame:
    """Split buckets of any size into time ranges with bounded row counts, identified by ``split``.

    Duplicate timestamps, from a stuck clock or repeated rows, reduce to one sample per lead in the map-side
    aggregation. Buckets that still hold too many distinct timestamps are split using a distributed sort.
    """
    lead1, lead2 = LEAD_COLUMNS.values()
    valid_idx1, valid_idx2 = (
        when(is_finite(name), col("sample_idx")) for name in (lead1, lead2)
    )
    missing = lit(np.nan)
    deduplicated = rows.groupBy(
        "record_id", "bucket", col("time_s").alias("moment")
    ).agg(
        F.array(zeroifnull(F.min(valid_idx1)), zeroifnull(F.min(valid_idx2))).alias(
            "sample_idx"
        ),
        array_repeat("time_s", 2).alias("time_s"),
        F.array(coalesce(min_by(lead1, valid_idx1), missing), missing).alias(lead1),
        F.array(missing, coalesce(min_by(lead2, valid_idx2), missing)).alias(lead2),
    )
    ordered = deduplicated.repartitionByRange(
        "record_id", "moment"
    ).sortWithinPartitions("record_id", "moment")
    splits = collect_bounded_lists(
        ordered.drop("moment"),
        ["record_id", "bucket"],
        (get_tuning_config(rows).crowded_bucket_rows + 1) // 2,
    )
    # Range partition boundaries come from random sampling, so materialize the result before it is read twice.
    return materialize(splits, "stretches").withColumn("split", get("time_s", 0))


def _clean_sample_arrays(
    sample_idx: np.ndarray, time_s: np.ndarray, voltage: np.ndarray
) -> tuple[np.ndarray, ...]:
    indices = np.flatnonzero(np.isfinite(voltage))
    if len(indices):
        indices = indices[np.lexsort((sample_idx[indices], time_s[indices]))]
        indices = indices[run_bounds(time_s[indices])[:-1]]
    return sample_idx[indices], time_s[indices], voltage[indices]


def _clean_chunk(sample_idx, time_s, voltage):
    yield _clean_sample_arrays(sample_idx, time_s, voltage)


def _clean_voltage(sample_idx, time_s, voltage):
    yield _clean_sample_arrays(sample_idx, time_s, voltage)[-1:]


def _build_lead_chunks(sample_idx, time_s, voltage_lead1, voltage_lead2):
    for lead_no, voltage in zip(LEAD_COLUMNS, (voltage_lead1, voltage_lead2)):
        sample_indices, times, voltages = _clean_sample_arrays(
            sample_idx, time_s, voltage
        )
        if len(times):
            yield lead_no, len(times), times[0], times[-1], voltages[
                0
            ], sample_indices, times, voltages


def _summarize_lead_chunks(sample_idx, time_s, voltage_lead1, voltage_lead2):
    for chunk in _build_lead_chunks(sample_idx, time_s, voltage_lead1, voltage_lead2):
        yield chunk[: -len(SAMPLE_ARRAY_COLUMNS)]
