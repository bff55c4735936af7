"""Ordered CSV files of any size, written with Spark's built-in sinks. See :mod:`waveframe.sources.parts`."""

import codecs
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyarrow import compute as pc
from pyarrow import csv as arrow_csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    desc,
    expr,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waveframe.functions.arrow import map_rows
from waveframe.operators.series import explode_samples
from waveframe.session import rebind_to_session, create_isolated_session
from waveframe.sources.file_steps import map_files, scan_files, walk_files
from waveframe.sources.filesystem import Folder
from waveframe.sources.frames import (
    ZSTD_SUFFIX,
    find_stretches,
    pack_frame,
    unpacked,
    unpacked_pieces,
)
from waveframe.sources.lines import TextFiles
from waveframe.tuning import get_fan_out_task_count, get_tuning_config

# Approximate limit on parts per task, since a task keeps all of its part files open until it finishes.
PARTS_PER_TASK = 32

# With one concurrent writer per part, the sink writes rows in input order instead of sorting them.
_NO_SORT_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 2**31 - 1}
# On a mounted file system, Hadoop would write a checksum file next to each part, orphaned once the part is moved.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
# A cached ViewFs mount table keeps using the file systems it was initialized with.
_NO_VIEWFS_CACHE_OPTIONS = {"fs.viewfs.impl.disable.cache": True}

# Number of subfolders whose files are counted up front, which may save the driver from listing them recursively.
_MAX_COUNTED_SUBFOLDERS = 8

_CSV_GLOB = f"*.{{csv,csv{ZSTD_SUFFIX}}}"

# Relative paths that Spark's file sources may treat as hidden.
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)[._]|\._COPYING_/")


def repartition_by_part(
    df: DataFrame, n_parts: int, order_col: str, min_tasks: int | None = None
) -> DataFrame:
    """Repartition by ``part_name``, which has about ``n_parts`` values, and sort each part by ``order_col``."""
    n_tasks = max(
        n_parts // PARTS_PER_TASK,
        min(min_tasks or get_fan_out_task_count(df), n_parts),
        1,
    )
    return df.repartition(n_tasks, "part_name").sortWithinPartitions(
        "part_name", order_col
    )


def write_parts(
    lines: DataFrame, folder: Folder, verbatim: bool = False, **options: str
) -> None:
    """Write one part file per ``part_name`` to a new ``folder``, preserving row order.

    The rows must come from :func:`repartition_by_part`, and may have been expanded since. All columns except
    ``part_name`` and ``line_no`` are written. Only line 0 is preceded by a header, so parts can be concatenated byte
    for byte. Set ``verbatim`` only if no field is null or needs quoting; the sink then skips scanning every character.
    """
    fields = lines.drop("part_name", "line_no").columns
    if verbatim:
        line = concat_ws(",", *fields)
        header = lit(",".join(fields) + "\n")
        texts = lines.select(
            "part_name", when(col("line_no") == 0, concat(header, line)).otherwise(line)
        )
    else:
        with_header = lines.selectExpr(
            "*",
            "explode(if(line_no = 0, array(true, false), array(false))) AS is_header",
        )
        texts = with_header.selectExpr(
            "part_name", *(f"if(is_header, '{f}', string({f})) AS {f}" for f in fields)
        )
    _save_parts(texts, folder, "text" if verbatim else "csv", **options)


def compress_rows(first_row: int, fields: Mapping[str, pa.Array]) -> bytes:
    """Compress string columns into a ``frame`` of the lines a verbatim :func:`write_parts` writes. Runs in a task."""
    rows = pc.binary_join_element_wise(*fields.values(), ",")
    header = pa.array([] if first_row else [",".join(fields)], pa.string())
    lines = pa.concat_arrays([header, rows, pa.array([""])])
    text = pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), "\n")[0]
    return pack_frame(text.as_buffer(), first_row + 1 - len(header))


def write_compressed_parts(frames: DataFrame, folder: Folder) -> None:
    """Like :func:`write_parts`, for rows that each hold a ``frame`` from :func:`compress_rows`."""
    _save_parts(frames.select("part_name", col("frame").cast("string")), folder, "text")


def read_numbered_rows(
    folder: Folder, pattern: str, keys: Sequence[Column], columns: Mapping[str, str]
) -> DataFrame:
    """Read the files whose URI matches ``pattern`` as ``keys``, a zero-based ``row_no`` and typed ``columns``.

    The keys are computed from the URI, exposed as ``path``, once per file or split. Fields must not be quoted.
    Large files are split across tasks, unless they are compressed and in a folder that only the session can access.
    """
    paths = folder.spark.createDataFrame([], "path string").limit(0)
    if not folder.exists():
        nulls = (
            lit(None).cast(dtype).alias(name)
            for name, dtype in {"row_no": "bigint", **columns}.items()
        )
        return paths.select(*keys, *nulls)
    text_files = partial(
        TextFiles, folder.spark, folder.uri, pattern, recursiveFileLookup=True
    )
    files = text_files(pathGlobFilter=_CSV_GLOB)
    is_compressed = col("path").endswith(ZSTD_SUFFIX)
    key_names = paths.select(*keys).columns
    array_ddl = ", ".join(f"{name} array<{dtype}>" for name, dtype in columns.items())
    schema = to_arrow_schema(
        StructType.fromDDL(", ".join(map(" ".join, columns.items())))
    )
    whole_files = files.whole_files().select(
        *keys, col("content").cast("binary"), is_compressed.alias("is_compressed")
    )
    whole_files = map_rows(
        whole_files,
        partial(_parse_file, schema=schema),
        f"start bigint, {array_ddl}",
        key_names,
    )
    rows = explode_samples(whole_files, key_names, "row_no")
    if not files.has_long_files():
        return rows
    if (
        folder.is_open_to_tasks
        and not (compressed := files.long_files().where(is_compressed)).isEmpty()
    ):
        compressed_splits = _distribute_compressed_splits(compressed, keys, folder)
        parse = partial(_parse_compressed_split, schema=schema)
        parsed = map_files(
            compressed_splits,
            parse,
            f"start bigint, {array_ddl}",
            key_names,
            root=folder,
        )
        rows = rows.union(explode_samples(parsed, key_names, "row_no"))
        files = text_files(pathGlobFilter="*.csv")
        if not files.has_long_files():
            return rows
    lines, _ = files.split_lines(lambda splits: splits.select(*keys, "place"))
    fields = (
        _extract_csv_field("line", index).try_cast(dtype)
        for index, dtype in enumerate(columns.values())
    )
    return rows.union(
        lines.where("line_no > 0").select(*key_names, col("line_no") - 1, *fields)
    )


def profile_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the relative ``path`` and ``n_rows``, excluding the header, of every CSV file under a folder.

    Hidden and compressed files are included. Files that Spark reads also get the ``first`` and ``last`` numeric value
    of the first column and the ``rms`` of the second.
    """
    folder = Folder(spark, path)
    if not folder.exists():
        return spark.createDataFrame(
            [], "path string, n_rows bigint, first double, last double, rms double"
        )
    splits = _profile_splits(scan_files(folder, "text", pathGlobFilter=_CSV_GLOB))
    splits = splits.withColumn("path", _relative_path("uri", folder))
    skipped_files = walk_files(
        folder,
        _is_skipped_by_spark,
        [] if folder.is_open_to_tasks else _find_fully_read_subfolders(folder),
    )
    skipped_files = skipped_files.repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    skipped_files = map_files(
        skipped_files, _count_lines, "n_lines bigint", root=folder
    )
    # A file of only a few bytes can appear in both the splits and the skipped files.
    n_rows = "greatest(sum(if(split IS NULL, 0, n_lines)) - 1, max(n_lines) - 1, 0)"
    files = splits.unionByName(skipped_files, allowMissingColumns=True).groupBy("path")
    files = files.agg(
        expr(f"{n_rows} AS n_rows"),
        *_first_last_aggs("first", "last", "split"),
        F.sum("energy").alias("energy"),
    )
    return files.selectExpr(
        "* EXCEPT (energy)", "sqrt(try_divide(energy, n_rows)) AS rms"
    )


def decode_uri(uri: Column) -> Column:
    """Percent-decode a URI component into its file system form, preserving literal plus signs."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def _save_parts(
    texts: DataFrame, folder: Folder, file_format: str, **options: str
) -> None:
    writer = rebind_to_session(
        texts, create_isolated_session(texts.sparkSession, _NO_SORT_CONF)
    ).write.partitionBy("part_name")
    if folder.is_mounted and folder.is_open_to_tasks:
        writer = writer.options(**_NO_CHECKSUM_OPTIONS)
    elif folder.links_to_mount:
        writer = writer.options(**_NO_CHECKSUM_OPTIONS, **_NO_VIEWFS_CACHE_OPTIONS)
    writer.options(maxRecordsPerFile=0, **options).save(folder.uri, file_format)


def _distribute_compressed_splits(
    files: DataFrame, keys: Sequence[Column], folder: Folder
) -> DataFrame:
    """Split large compressed files at frame boundaries and repartition the splits across tasks."""
    files = files.select(*keys, _relative_path("path", folder).alias("file"), "size")
    find_splits = partial(
        find_stretches, least_bytes=get_tuning_config(files).whole_file_bytes // 4
    )
    splits = map_files(
        files, find_splits, "first_line bigint, begin bigint, end bigint", root=folder
    )
    return splits.repartition(get_fan_out_task_count(files), "file", "begin")


def _parse_file(content, is_compressed, *, schema):
    """Parse a whole file with Arrow, which is several times faster than splitting lines and fields in Spark."""
    if is_compressed:
        yield from _parse_frames(content, 0, schema)
    else:
        table = arrow_csv.read_csv(
            pa.py_buffer(content), **_arrow_csv_options(schema, has_header=True)
        )
        yield 0, *(column.combine_chunks() for column in table.columns)


def _parse_compressed_split(file, first_line, begin, end, *, root, schema):
    return _parse_frames(b"".join(root.read(file, begin, end)), first_line, schema)


def _parse_frames(
    content: bytes, first_line: int, schema: pa.Schema
) -> Iterator[tuple]:
    """Parse compressed CSV in batches, since the compressed size is a poor predictor of the decompressed size."""
    row_no = max(first_line - 1, 0)
    for batch in arrow_csv.open_csv(
        unpacked(content), **_arrow_csv_options(schema, has_header=first_line == 0)
    ):
        yield row_no, *batch.columns
        row_no += len(batch)


def _arrow_csv_options(schema: pa.Schema, has_header: bool) -> dict[str, object]:
    return {
        "read_options": arrow_csv.ReadOptions(
            column_names=schema.names, skip_rows=int(has_header), use_threads=False
        ),
        "convert_options": arrow_csv.ConvertOptions(
            column_types=schema, null_values=[""]
        ),
    }


def _relative_path(uri_col: str, folder: Folder) -> Column:
    depth = len(re.findall("[^/]+", folder.uri))
    return decode_uri(regexp_replace(uri_col, f"^([^/]+/+){{{depth}}}", ""))


def _find_fully_read_subfolders(folder: Folder) -> list[str]:
    """Among the subfolders with the most files, return those in which Spark reads every file."""
    paths = scan_files(folder, "binaryFile", pathGlobFilter=_CSV_GLOB)
    paths = paths.where(col("length") > len(codecs.BOM_UTF8))
    subfolders = paths.select(
        regexp_extract(_relative_path("file.file_path", folder), "^([^/]*)/", 1).alias(
            "name"
        )
    )
    largest = (
        subfolders.where("name != ''")
        .groupBy("name")
        .count()
        .orderBy(desc("count"))
        .take(_MAX_COUNTED_SUBFOLDERS)
    )
    return [name for name, n_files in largest if folder.count_files(name) == n_files]


def _profile_splits(lines: DataFrame) -> DataFrame:
    parsed = lines.select(
        input_file_name().alias("uri"),
        input_file_block_start().alias("split"),
        monotonically_increasing_id().alias("id"),
        *(
            _extract_csv_field("value", index).try_cast("double").alias(name)
            for index, name in enumerate("xy")
        ),
    )
    return parsed.groupBy("uri", "split").agg(
        count("*").alias("n_lines"),
        expr("sum(y * y) AS energy"),
        *_first_last_aggs("x", "x", "id"),
    )


def _extract_csv_field(line_col: str, index: int) -> Column:
    prefix = substring_index(line_col, ",", index + 1)
    return substring_index(prefix, ",", -1) if index else prefix


def _first_last_aggs(
    first_col: str, last_col: str, order_col: str
) -> tuple[Column, Column]:
    return (
        expr(
            f"min_by({first_col}, if({first_col} IS NULL, NULL, {order_col})) AS first"
        ),
        expr(f"max_by({last_col}, if({last_col} IS NULL, NULL, {order_col})) AS last"),
    )


def _is_skipped_by_spark(path: str, size: int) -> bool:
    is_csv = path.removesuffix(ZSTD_SUFFIX).endswith(".csv")
    return is_csv and (
        size <= len(codecs.BOM_UTF8) or bool(_HIDDEN_PATH_PATTERN.search(path))
    )


def _count_lines(path, *, root):
    n_line_breaks = 0
    last_byte = b"\n"
    chunks = root.read(path)
    for chunk in unpacked_pieces(chunks) if path.endswith(ZSTD_SUFFIX) else chunks:
        n_line_breaks += (
            chunk.count(b"\n") + chunk.count(b"\r") - (last_byte + chunk).count(b"\r\n")
        )
        last_byte = chunk[-1:]
    yield (n_line_breaks + (last_byte not in b"\r\n"),)
