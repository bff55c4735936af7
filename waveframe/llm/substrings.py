"""Suffix-array deduplication: remove every later occurrence of a long substring, within and across documents.

A *window* is ``min_length`` consecutive bytes of a document. A full corpus does not fit in one index, so windows are
routed to bounded shards that co-locate equal windows, and each shard's Burrows-Wheeler transform finds the duplicates:

1. Every window has an anchor (see :mod:`anchors`). Windows with a unique anchor have no duplicates and are skipped.
2. Each repeated anchor is assigned a partition key, ``home``: the hash of one of the document blocks that contain it.
   The windows of a duplicated passage mostly share this key, so they are shuffled together as one text segment.
3. Skewed keys are salted. The first occurrence in each salted partition remains unresolved, and is reprocessed with
   longer anchors, up to the full window. Each pass reduces the unresolved data.

Hashes are used only for partitioning. Duplicates are confirmed on the actual bytes, so the result is exact.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    floor,
    get,
    lit,
    octet_length,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from waveframe.functions.arrow import run_bounds
from waveframe.llm.anchors import find_anchor_runs
from waveframe.llm.batches import (
    Batches,
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
)
from waveframe.llm.bwt import find_repeated_positions
from waveframe.llm.corpus import (
    deduplicate_by_key,
    repartition_if_small,
    stored,
    select_texts,
    total,
    sanitized_text,
)
from waveframe.llm.joins import skewed_join
from waveframe.tuning import get_fan_out_task_count

# A fragment holds a document's ``data`` from byte offset ``origin``: the full text at first, then unresolved ranges.
_FRAGMENT_KEYS = ["doc_id", "origin"]


def find_duplicate_spans(
    docs: DataFrame, min_length: int = 100, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Return ``doc_id, start, stop`` for each maximal UTF-8 byte range covered by windows that also occur earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same one; overlaps count.
    ``shard_bytes`` limits the text per shard and does not affect the result. A shard's index uses about 80 times as
    much memory as its text.

    Null texts and texts shorter than ``min_length`` have no spans; very long texts are split across shards. Rows with
    a null id are dropped, and the rest are deduplicated by id first (see :func:`deduplicate_by_key`), so rows that
    share an id do not match each other. Other columns are ignored, and empty input produces empty output.
    """
    return _DuplicateSpanSearch(min_length, shard_bytes).spans(deduplicate_by_key(docs))


def remove_duplicate_spans(
    docs: DataFrame, min_length: int = 100, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove duplicate spans, returning ``doc_id, n_bytes, spans, kept`` for each document.

    ``spans`` holds the removed ranges (see :func:`find_duplicate_spans`), and ``kept`` holds the remaining bytes.
    """
    docs = deduplicate_by_key(docs)
    doc_spans = _group_spans_by_document(
        _DuplicateSpanSearch(min_length, shard_bytes).spans(docs)
    )
    spans = coalesce("spans", array())
    remaining_bytes = _remove_spans(col("text"), spans, "binary", b"".join)
    joined = select_texts(docs).join(doc_spans, "doc_id", "left")
    n_bytes = octet_length("text").cast("long")
    return joined.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        spans.alias("spans"),
        remaining_bytes.alias("kept"),
    )


def deduplicate_substrings(
    docs: DataFrame, min_length: int = 100, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove duplicate spans (see :func:`find_duplicate_spans`) from ``text``, preserving all other columns.

    Partially removed characters are dropped so that the text stays valid UTF-8. Documents whose entire text is removed
    are filtered out. Null and empty texts are unchanged.
    """

    def decode_and_concat(pieces: list[bytes]) -> str:
        return "".join(piece.decode(errors="ignore") for piece in pieces)

    docs = deduplicate_by_key(docs)
    doc_spans = _group_spans_by_document(
        _DuplicateSpanSearch(min_length, shard_bytes).spans(docs)
    )
    text = when(
        col("text").isNotNull(),
        _remove_spans(
            sanitized_text(),
            coalesce(doc_spans["spans"], array()),
            "string",
            decode_and_concat,
        ),
    )
    first_span = get(doc_spans["spans"], 0)
    should_keep = first_span.isNull() | (
        first_span["stop"] - first_span["start"] < octet_length(sanitized_text())
    )
    joined = docs.join(doc_spans, docs["doc_id"] == doc_spans["doc_id"], "left").filter(
        should_keep
    )
    return joined.withColumn("text", text).drop(doc_spans["doc_id"], doc_spans["spans"])


@dataclass(frozen=True)
class _DuplicateSpanSearch:
    length: int
    shard_bytes: int

    def __post_init__(self) -> None:
        if not 0 < 2 * self.length <= self.shard_bytes:
            raise ValueError(
                "min_length must be positive and at most half of shard_bytes"
            )

    @property
    def place_windows(self) -> int:
        """Number of windows per document block.

        Even stored separately they fill at most half a shard, so the data under a salted key is guaranteed to shrink.
        """
        return self.shard_bytes // (2 * self.length)

    def spans(self, docs: DataFrame) -> DataFrame:
        data = col("text").cast("binary").alias("data")
        fragments = select_texts(docs).select(
            "doc_id", lit(0).cast("long").alias("origin"), data
        )
        spans_by_pass = []
        for anchor_bytes in chain(
            [self.length * 2 // 5, self.length * 4 // 5], repeat(self.length)
        ):
            results = stored(
                self._judge(fragments, max(anchor_bytes, 1), seed=len(spans_by_pass)),
                "repeats",
            )
            spans_by_pass.append(
                results.filter("data is null").select("doc_id", "start", "stop")
            )
            fragments = results.filter("data is not null").select(
                "doc_id", col("start").alias("origin"), "data"
            )
            if fragments.isEmpty():
                return _merged(reduce(DataFrame.union, spans_by_pass))

    def _judge(self, fragments: DataFrame, anchor_bytes: int, seed: int) -> DataFrame:
        """Run one duplicate detection pass, returning ``doc_id, start, stop, data``.

        Rows with null ``data`` are confirmed duplicate spans; the rest are unresolved fragments.
        """
        anchor_runs = _compute_anchor_runs(
            repartition_if_small(fragments),
            self.length,
            anchor_bytes,
            self.place_windows,
        )
        block_hash = xxhash64("doc_id", floor(col("first") / self.place_windows))
        run_bytes = col("windows") + self.length - 1
        repeated_anchors = stored(
            anchor_runs.groupBy("anchor")
            .agg(
                F.min(block_hash).alias("home"),
                F.sum("occurrences").alias("size"),
                F.sum(run_bytes).alias("load"),
            )
            .filter("size > 1")
            .withColumn(
                "parts",
                ceil(F.sum("load").over(Window.partitionBy("home")) / self.shard_bytes),
            ),
            "homes",
        )
        n_shards = 2 * total(repeated_anchors, "load") // self.shard_bytes + 1
        shard = pmod(
            shiftright("home", 1) + pmod(xxhash64(block_hash, lit(seed)), "parts"),
            lit(n_shards),
        )
        route = struct(
            "first", "windows", shard.alias("shard"), (col("parts") > 1).alias("split")
        )
        routes = (
            skewed_join(
                anchor_runs,
                repeated_anchors,
                ["anchor"],
                ["doc_id", "first"],
                sizes=repeated_anchors,
            )
            .select(*_FRAGMENT_KEYS, route.alias("route"))
            .repartition(*_FRAGMENT_KEYS)
            .groupBy(*_FRAGMENT_KEYS)
            .agg(collect_list("route").alias("routes"))
        )
        segments = _extract_segments(
            fragments.join(routes.hint("merge"), _FRAGMENT_KEYS), self.length
        )
        return _verdicts(
            segments.repartition(
                min(n_shards, get_fan_out_task_count(fragments)), "shard"
            ),
            self.length,
        )


def _compute_anchor_runs(
    fragments: DataFrame, length: int, anchor_bytes: int, windows_per_block: int
) -> DataFrame:
    """Return runs of windows that share an anchor. Periodic text repeats its anchor and yields one row per block."""

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            doc_ids, origins = (batch[name].to_numpy() for name in _FRAGMENT_KEYS)
            for row, first, windows, anchor in find_anchor_runs(
                *to_byte_buffer(batch["data"]), length, anchor_bytes
            ):
                first = first + origins[row]
                bounds = run_bounds(row, anchor, first // windows_per_block)
                run_starts = bounds[:-1]
                columns = {
                    "doc_id": doc_ids[row],
                    "origin": origins[row],
                    "anchor": anchor,
                    "first": first,
                }
                counts = {
                    "windows": np.add.reduceat(windows, run_starts),
                    "occurrences": np.diff(bounds),
                }
                yield pa.record_batch(
                    {name: column[run_starts] for name, column in columns.items()}
                    | counts
                )

    schema = "doc_id long, origin long, anchor long, first long, windows long, occurrences long"
    return fragments.mapInArrow(process_batches, schema)


def _extract_segments(routed_fragments: DataFrame, length: int) -> DataFrame:
    """Extract the bytes of the routed windows, merging adjacent windows with the same route into one segment."""

    def process_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            routes = pa.RecordBatch.from_struct_array(batch["routes"].flatten())
            routes = routes.append_column("row", batch["routes"].value_parent_indices())
            routes = routes.sort_by([("row", "ascending"), ("first", "ascending")])
            first, windows, shard, split, row = (
                column.to_numpy(zero_copy_only=False) for column in routes.columns
            )
            window_offsets = lengths_to_offsets(windows)
            bounds = run_bounds(row, shard, split, first - window_offsets[:-1])
            run_starts, rows = bounds[:-1], row[bounds[:-1]]
            data, offsets = to_byte_buffer(batch["data"])
            starts = (
                offsets[rows] + first[run_starts] - batch["origin"].to_numpy()[rows]
            )
            ends = starts + np.diff(window_offsets[bounds]) + length - 1
            segment_data = pa.array(
                [data[start:end].tobytes() for start, end in zip(starts, ends)]
            )
            columns = {
                "shard": shard[run_starts],
                "split": split[run_starts],
                "doc_id": batch["doc_id"].take(rows),
            }
            yield pa.record_batch(
                columns | {"start": first[run_starts], "data": segment_data}
            )

    return routed_fragments.mapInArrow(
        process_batches,
        "shard long, split boolean, doc_id long, start long, data binary",
    )


def _verdicts(segments: DataFrame, length: int) -> DataFrame:
    def classify_windows(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        buffer, offsets = to_byte_buffer(shard["data"].combine_chunks())
        sizes = np.diff(offsets)
        is_window = np.arange(len(buffer)) <= np.repeat(offsets[1:] - length, sizes)
        is_duplicate = find_repeated_positions(buffer, is_window, length)
        is_unresolved = (
            is_window & ~is_duplicate & np.repeat(shard["split"].to_numpy(), sizes)
        )
        bounds = np.union1d(run_bounds(is_duplicate, is_unresolved), offsets)

        def build_spans(mask: np.ndarray, with_data: bool) -> pa.Table:
            is_selected = mask[bounds[:-1]]
            run_starts = bounds[:-1][is_selected]
            lengths = np.diff(bounds)[is_selected] + length - 1
            rows = np.searchsorted(offsets, run_starts, side="right") - 1
            start = shard["start"].to_numpy()[rows] + run_starts - offsets[rows]
            data = pa.nulls(len(rows), pa.binary())
            if with_data:
                data = to_binary_array(
                    buffer[concat_ranges(run_starts, lengths)],
                    lengths_to_offsets(lengths),
                )
            doc_id = shard["doc_id"].to_numpy()[rows]
            return pa.table(
                {
                    "doc_id": doc_id,
                    "start": start,
                    "stop": start + lengths,
                    "data": data,
                }
            )

        return pa.concat_tables(
            [build_spans(is_duplicate, False), build_spans(is_unresolved, True)]
        ).combine_chunks()

    return segments.groupBy("shard").applyInArrow(
        classify_windows, "doc_id long, start long, stop long, data binary"
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > prev_max_stop)
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("run")
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    sorted_spans = sort_array(collect_list(struct("start", "stop"))).alias("spans")
    # Hint a sort-merge join: Spark's size estimate assumes one element per array, so it might broadcast all spans.
    return spans.groupBy("doc_id").agg(sorted_spans).hint("merge")


def _remove_spans(
    text: Column,
    spans: Column,
    kind: str,
    concat_fn: Callable[[list[bytes]], bytes | str],
) -> Column:
    """Remove ``spans`` from ``text`` and combine the remaining pieces with ``concat_fn``.

    Uses a UDF because Spark's built-in ``substring`` would copy the text once per span.
    """

    def remove_from_text(data: bytes, row_spans: list[dict]) -> bytes | str:
        starts = [0, *(span["stop"] for span in row_spans)]
        ends = [*(span["start"] for span in row_spans), len(data)]
        return concat_fn([data[start:end] for start, end in zip(starts, ends)])

    @arrow_udf(kind)
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = (
            remove_from_text(data.as_py(), row_spans.as_py())
            for data, row_spans in zip(texts, span_lists)
        )
        return pa.array(results, pa.type_for_alias(kind), size=len(texts))

    return remove_spans_udf(text.cast("binary"), spans)
