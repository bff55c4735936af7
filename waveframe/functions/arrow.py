"""Run NumPy kernels over rows that hold bounded arrays.

Spark handles partitioning, joins and shuffles; a kernel only receives a chunk of a series or a batch of beats.
A kernel's positional parameters name its input columns, and ``returns`` is the DDL schema of its output fields. For
row-wise mappings, the ``keep`` columns are passed through; the default is all scalar columns that are not replaced.
"""

import heapq
import inspect
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

Kernel = Callable[..., Iterable[tuple]]
Batches = Iterator[pa.RecordBatch]

# Results are flushed to Spark once this many values, or bytes of binary fields, are buffered.
_FLUSH_THRESHOLD_VALUES = 1 << 18

# Larger batches are processed in slices of about this size to keep NumPy's temporary arrays small.
_SLICE_BYTES = 1 << 23

# Maximum number of rows interleaved at a time; each has an active kernel holding its own arrays.
_MAX_INTERLEAVED_ROWS = 256


def scalar_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if not isinstance(field.dataType, ArrayType)
    ]


def array_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, ArrayType)]


def kernel_inputs(kernel: Callable) -> list[str]:
    parameters = inspect.signature(kernel).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.kind is parameter.POSITIONAL_OR_KEYWORD
    ]


def map_rows(
    df: DataFrame, kernel: Kernel, returns: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Call ``kernel`` on every row, with arrays as read-only NumPy views, and emit one row per yielded tuple."""
    inputs = kernel_inputs(kernel)
    builder = _OutputBuilder(df, returns, keep)

    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            yield from builder.collect(
                batch, enumerate(kernel(*row) for row in iterate_rows(batch, inputs))
            )

    return builder.narrow(df, inputs).mapInArrow(process_partition, builder.schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    kernel: Kernel,
    returns: str,
    keep: Sequence[str] | None = None,
    inputs: Sequence[str] | None = None,
) -> DataFrame:
    """Repartition by ``keys`` and call ``kernel`` once per group, with arrays concatenated in ``order_by`` order and
    scalars taken from the first row. The caller must ensure that group sizes are bounded.
    """
    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return map_sorted_groups(sorted_df, keys, kernel, returns, keep, inputs)


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Kernel,
    returns: str,
    keep: Sequence[str] | None = None,
    inputs: Sequence[str] | None = None,
) -> DataFrame:
    """Like :func:`map_groups`, but without the shuffle. Each group's rows must already be contiguous in one partition."""
    inputs, builder = inputs or kernel_inputs(kernel), _OutputBuilder(
        df, returns, keys if keep is None else keep
    )

    def apply_kernel(batch: pa.RecordBatch, bounds: np.ndarray) -> Batches:
        results = (kernel(*group) for group in iterate_rows(batch, inputs, bounds))
        return builder.collect(batch, zip(bounds.tolist(), results))

    def process_partition(batches: Batches) -> Batches:
        pending_group = None
        for batch in _slice_batches(batches):
            batch = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            bounds = key_bounds(batch, keys)
            yield from apply_kernel(batch, bounds[:-1])
            pending_group = batch.slice(bounds[-2])
        if pending_group is not None:
            yield from apply_kernel(pending_group, np.array([0, len(pending_group)]))

    return builder.narrow(df, [*keys, *inputs]).mapInArrow(
        process_partition, builder.schema
    )


def map_rows_interleaved(
    df: DataFrame,
    kernel: Kernel,
    returns: str,
    keep: Sequence[str],
    grouped: bool = False,
) -> DataFrame:
    """Like :func:`map_rows`, but interleave the results of adjacent rows with a k-way merge on their first two fields.

    With ``grouped``, adjacent rows with equal ``keep`` values are treated as one row, as in :func:`map_groups`. A batch
    boundary may split a group, so grouping must affect only the layout of the results, not their correctness.
    """
    inputs = kernel_inputs(kernel)
    builder = _OutputBuilder(df, returns, keep)

    def process_partition(batches: Batches) -> Batches:
        for batch in _slice_batches(batches):
            bounds = key_bounds(batch, keep) if grouped else np.arange(len(batch) + 1)
            rows = zip(bounds.tolist(), iterate_rows(batch, inputs, bounds))
            while iterators := [
                zip(repeat(row_idx), kernel(*args))
                for row_idx, args in islice(rows, _MAX_INTERLEAVED_ROWS)
            ]:
                merged = heapq.merge(*iterators, key=lambda item: item[1][:2])
                yield from builder.collect(
                    batch, ((row_idx, [result]) for row_idx, result in merged)
                )

    return builder.narrow(df, inputs).mapInArrow(process_partition, builder.schema)


def map_matrices(
    df: DataFrame, kernel: Callable, returns: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Call ``kernel`` on whole batches, passing fixed-length array columns as matrices and scalar columns as vectors.

    The kernel must return one matrix or vector per declared field, each with one row per input row.
    """
    inputs = kernel_inputs(kernel)
    builder = _OutputBuilder(df, returns, keep)

    def process_partition(batches: Batches) -> Batches:
        for batch in _slice_batches(batches):
            yield builder.batch(
                batch,
                np.arange(len(batch)),
                kernel(*(to_matrix(batch[name]) for name in inputs)),
            )

    return builder.narrow(df, inputs).mapInArrow(process_partition, builder.schema)


def summarize_matrices(
    df: DataFrame, keys: Sequence[str], kernel: Kernel, returns: str
) -> DataFrame:
    """Map-side aggregation: call ``kernel`` on the matrices of each key's rows within each batch."""
    builder = _OutputBuilder(df, returns, keys)

    def process_partition(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            yield from _reduce_groups(batch, keys, kernel, builder)

    return builder.narrow(df, kernel_inputs(kernel)).mapInArrow(
        process_partition, builder.schema
    )


def aggregate_matrices(
    df: DataFrame, keys: Sequence[str], summarize: Kernel, merge: Kernel, returns: str
) -> DataFrame:
    """Aggregate to one row per key: ``summarize`` before the shuffle, then ``merge`` the summaries batch by batch."""
    summaries = summarize_matrices(df, keys, summarize, returns)
    return merge_matrices(
        summaries.repartition(*keys).sortWithinPartitions(*keys), keys, merge, returns
    )


def merge_matrices(
    summaries: DataFrame, keys: Sequence[str], merge: Kernel, returns: str
) -> DataFrame:
    """Run the reduce step of :func:`aggregate_matrices` on summaries already partitioned and sorted by ``keys``."""
    builder = _OutputBuilder(summaries, returns, keys)

    def process_partition(batches: Batches) -> Batches:
        pending_group = []
        for batch in filter(len, batches):
            merged = pa.concat_batches(
                list(
                    _reduce_groups(
                        pa.concat_batches([*pending_group, batch]), keys, merge, builder
                    )
                )
            )
            yield merged.slice(0, len(merged) - 1)
            pending_group = [merged.slice(len(merged) - 1).cast(batch.schema)]
        yield from pending_group

    return summaries.mapInArrow(process_partition, builder.schema)


def collect_bounded_lists(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Collect rows with equal, non-null ``keys`` into arrays of at most ``limit`` rows, without a shuffle.

    Unlike ``collect_list``, this is safe for skewed keys: a large group is split across multiple output rows.
    Row order within each key is preserved. Existing array columns are concatenated.
    """
    array_names = array_columns(df)
    list_fields = [
        f if f.name in array_names else StructField(f.name, ArrayType(f.dataType))
        for f in df.drop(*keys).schema
    ]
    schema = StructType([df.schema[key] for key in keys] + list_fields)
    arrow_schema = to_arrow_schema(schema)

    def collect_column(column: pa.Array, bounds: np.ndarray) -> pa.Array:
        if pa.types.is_list(column.type):
            return _list_array(column.values, column.offsets.to_numpy()[bounds])
        return _list_array(column, bounds)

    def process_partition(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            batch = batch.sort_by([(key, "ascending") for key in keys])
            group_bounds = key_bounds(batch, keys)
            index_in_group = np.arange(len(batch)) - np.repeat(
                group_bounds[:-1], np.diff(group_bounds)
            )
            bounds = np.append(np.flatnonzero(index_in_group % limit == 0), len(batch))
            columns = [batch[key].take(bounds[:-1]) for key in keys]
            columns += [
                collect_column(batch[field.name], bounds) for field in list_fields
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def iterate_rows(
    batch: pa.RecordBatch, columns: Sequence[str], bounds: np.ndarray | None = None
) -> Iterator[tuple]:
    """Iterate over a batch's rows, or the groups delimited by ``bounds``, as tuples of Python scalars and NumPy views."""
    bounds = np.arange(len(batch) + 1) if bounds is None else bounds
    return zip(*(_to_python_values(batch[name], bounds) for name in columns))


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset. The arrays must be non-empty."""
    key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.concatenate(([0], np.flatnonzero(key_changed) + 1, [len(keys[0])]))


def key_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    return run_bounds(*(batch[key].to_numpy(zero_copy_only=False) for key in keys))


def to_matrix(column: pa.Array) -> np.ndarray:
    """Convert a column of fixed-length arrays to a matrix, or a scalar column to a vector."""
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


class _OutputBuilder:
    """Builds a kernel's output batches: the pass-through input columns, followed by the declared fields."""

    def __init__(self, df: DataFrame, returns: str, keep: Sequence[str] | None) -> None:
        return_schema = StructType.fromDDL(returns)
        self.keep = [
            name
            for name in (scalar_columns(df) if keep is None else keep)
            if name not in return_schema.names
        ]
        self.schema = StructType(
            [df.schema[name] for name in self.keep] + return_schema.fields
        )
        self.arrow_schema = to_arrow_schema(self.schema)
        self._sized = [
            i
            for i, f in enumerate(return_schema)
            if isinstance(f.dataType, ArrayType | BinaryType)
        ]

    def narrow(self, df: DataFrame, inputs: Sequence[str]) -> DataFrame:
        """Select only the required columns, since Spark cannot apply column pruning to a Python function's input."""
        return df.selectExpr(*dict.fromkeys([*self.keep, *inputs]))

    def batch(
        self, source: pa.RecordBatch, row_indices: np.ndarray, fields: Iterable
    ) -> pa.RecordBatch:
        passthrough_columns = [source[name].take(row_indices) for name in self.keep]
        result_types = self.arrow_schema.types[len(passthrough_columns) :]
        result_columns = [
            _to_arrow(values, data_type)
            for values, data_type in zip(fields, result_types, strict=True)
        ]
        return pa.RecordBatch.from_arrays(
            passthrough_columns + result_columns, schema=self.arrow_schema
        )

    def collect(
        self, source: pa.RecordBatch, results: Iterable[tuple[int, Iterable[tuple]]]
    ) -> Batches:
        """Buffer the tuples yielded for rows of ``source`` and emit them as batches of bounded size."""
        row_indices, buffer, buffered_size = [], [], 0
        for row_idx, row_results in results:
            for result in row_results:
                row_indices.append(row_idx)
                buffer.append(result)
                buffered_size += len(result) + sum(len(result[i]) for i in self._sized)
                if buffered_size >= _FLUSH_THRESHOLD_VALUES:
                    yield self.batch(source, np.array(row_indices), zip(*buffer))
                    row_indices, buffer, buffered_size = [], [], 0
        if buffer:
            yield self.batch(source, np.array(row_indices), zip(*buffer))


def _slice_batches(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        rows_per_slice = max(len(batch) * _SLICE_BYTES // batch.nbytes, 1)
        yield from (
            batch.slice(begin, rows_per_slice)
            for begin in range(0, len(batch), rows_per_slice)
        )


def _reduce_groups(
    batch: pa.RecordBatch, keys: Sequence[str], kernel: Kernel, builder: _OutputBuilder
) -> Batches:
    batch = batch.sort_by([(key, "ascending") for key in keys])
    matrices = [to_matrix(batch[name]) for name in kernel_inputs(kernel)]
    group_ranges = pairwise(key_bounds(batch, keys).tolist())
    return builder.collect(
        batch,
        (
            (begin, kernel(*(m[begin:end] for m in matrices)))
            for begin, end in group_ranges
        ),
    )


def _to_python_values(column: pa.Array, bounds: np.ndarray) -> list:
    if not pa.types.is_list(column.type):
        return column.take(bounds[:-1]).to_pylist()
    values = column.values.to_numpy(zero_copy_only=False)
    return [
        values[begin:end]
        for begin, end in pairwise(column.offsets.to_numpy()[bounds].tolist())
    ]


def _list_array(values: pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def _to_arrow(values: Sequence | np.ndarray, data_type: pa.DataType) -> pa.Array:
    if not pa.types.is_list(data_type):
        return pa.array(values, data_type)
    if isinstance(values, np.ndarray):
        return _list_array(
            pa.array(values.ravel(), data_type.value_type),
            np.arange(len(values) + 1) * values.shape[1],
        )
    is_arrow = isinstance(values[0], pa.Array)
    flattened = (
        pa.concat_arrays(values)
        if is_arrow
        else pa.array(np.concatenate(values), data_type.value_type)
    )
    return _list_array(flattened, np.cumsum([0, *map(len, values)]))
