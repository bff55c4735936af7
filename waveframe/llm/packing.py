"""Pack tokenized documents into training sequences by first-fit decreasing, in independent random groups."""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from waveframe.llm.corpus import deduplicate_by_key, select_texts, total
from waveframe.llm.encoders import TOKEN_ID_BYTES, broadcast_encoder
from waveframe.tuning import get_fan_out_task_count

# Per-row overhead added to the text size, so that groups of empty documents are also bounded.
_ROW_BYTES = 64

_PIECE_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("doc_id", "doc_tokens", "start", "length", "sequence_id", "offset")
    ]
    + [("ids", pa.binary())]
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.02,
    group_bytes: int = 1 << 22,
    seed: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per document piece: ``doc_id, doc_tokens, start, length, sequence_id, offset, ids``. ``end_id`` is
    appended to each document's tokens, and ``ids`` holds the piece's token ids as little-endian 32-bit integers.
    Each token belongs to exactly one piece, and the pieces of a sequence are contiguous from offset 0. Sequence ids
    are unique but not consecutive. See :func:`first_fit_decreasing` for when documents are split.

    Documents are hash-partitioned by id and ``seed`` into groups of about ``group_bytes``, each packed independently.
    The result therefore does not depend on input order or partitioning, and task retries are deterministic.
    ``by_word`` speeds up tokenizers that discard whitespace (see :func:`broadcast_encoder`).

    Null and empty texts encode to just ``end_id``, very long texts span multiple sequences, and ties in length are
    broken by ascending id. Rows with a null id are dropped, and the rest are deduplicated by id (see
    :func:`deduplicate_by_key`). Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1 or not 0 <= max_padding < 1:
        raise ValueError(
            "capacity must be positive, and max_padding at least 0 and below 1"
        )
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, by_word)
    eos_bytes = end_id.to_bytes(TOKEN_ID_BYTES, "little")

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        doc_ids = group["doc_id"].to_pylist()
        base_sequence_id = group["group"][0].as_py() << 32
        encoded = [
            ids + eos_bytes
            for ids in get_encoder().encode(group["text"].combine_chunks())
        ]
        # Release the encoder's temporary memory, which Arrow would otherwise retain in workers that outlive the job.
        pa.default_memory_pool().release_unused()
        sizes = [len(ids) // TOKEN_ID_BYTES for ids in encoded]
        pieces = []
        for doc, start, length, sequence, offset in first_fit_decreasing(
            sizes, capacity, max_padding
        ):
            ids = encoded[doc][
                start * TOKEN_ID_BYTES : (start + length) * TOKEN_ID_BYTES
            ]
            pieces.append(
                (
                    doc_ids[doc],
                    sizes[doc],
                    start,
                    length,
                    base_sequence_id + sequence,
                    offset,
                    ids,
                )
            )
        return pa.table(list(map(list, zip(*pieces))), schema=_PIECE_SCHEMA)

    texts = select_texts(deduplicate_by_key(docs))
    n_groups = (
        total(texts, octet_length("text").cast("long") + _ROW_BYTES) // group_bytes + 1
    )
    bucketed = texts.withColumn(
        "group", pmod(xxhash64("doc_id", lit(seed)), lit(n_groups)).cast("int")
    )
    schema = "doc_id long, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"
    return (
        bucketed.repartitionById(min(n_groups, get_fan_out_task_count(docs)), "group")
        .groupBy("group")
        .applyInArrow(pack_group, schema)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate pieces into sequences, returning ``sequence_id, n_tokens, offsets, ids``.

    ``offsets`` holds the start of each piece. ``ids`` is padded to ``capacity``, unless the token count is a power of
    two, in which case the sequence can be batched without padding.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    n_pad_tokens = (padded_length(col("n_tokens"), capacity) - col("n_tokens")).cast(
        "int"
    )
    padding = unhex(
        repeat(lit(pad_id.to_bytes(TOKEN_ID_BYTES, "little").hex()), n_pad_tokens)
    )
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select(
        "sequence_id", "n_tokens", offsets, concat(ids, padding).alias("ids")
    )


def padded_length(n_tokens: Column, capacity: int) -> Column:
    return when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)


def first_fit_decreasing(
    sizes: Sequence[int], capacity: int, max_padding: float
) -> Iterator[tuple[int, ...]]:
    """Bin-pack items of the given sizes, yielding ``(item, start, length, bin, offset)`` for each piece.

    Each item first fills as many full bins as it can. The remainders are then placed, largest first, in the first bin
    that fits. The bin count is limited by ``max_padding``, the fraction of capacity that may stay unused. If a
    remainder fits in no bin (e.g. when all are just over half a bin), it is split to fill the emptiest one.
    """
    full_bins = [
        (item, start)
        for item, size in enumerate(sizes)
        for start in range(0, size - capacity + 1, capacity)
    ]
    for bin_idx, (item, start) in enumerate(full_bins):
        yield item, start, capacity, bin_idx, 0

    max_remainder_bins = math.ceil(sum(sizes) / (capacity * (1 - max_padding))) - len(
        full_bins
    )
    bins = CapacityTree(min(max_remainder_bins, len(sizes)), capacity)
    for item in sorted(range(len(sizes)), key=lambda item: -(sizes[item] % capacity)):
        remaining = sizes[item] % capacity
        while remaining:
            length = min(remaining, bins.most_room)
            bin_idx, free_capacity = bins.take_first_fit(length)
            yield item, sizes[item] - remaining, length, len(
                full_bins
            ) + bin_idx, capacity - free_capacity
            remaining -= length


class CapacityTree:
    """Tournament tree for O(log n) first-fit lookups. Each node stores the maximum free capacity in its subtree."""

    def __init__(self, n_bins: int, capacity: int) -> None:
        self._leaves = 1 << max(n_bins - 1, 0).bit_length()
        self._room = (
            [0] * self._leaves + [capacity] * n_bins + [0] * (self._leaves - n_bins)
        )
        for node in reversed(range(1, self._leaves)):
            self._replay(node)

    @property
    def most_room(self) -> int:
        return self._room[1]

    def take_first_fit(self, size: int) -> tuple[int, int]:
        """Allocate ``size`` in the first bin that fits, and return the bin's index and previous free capacity.

        ``size`` must not exceed :attr:`most_room`.
        """
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._room[2 * node] < size)
        allocation = node - self._leaves, self._room[node]
        self._room[node] -= size
        while node := node // 2:
            self._replay(node)
        return allocation

    def _replay(self, node: int) -> None:
        self._room[node] = max(self._room[2 * node], self._room[2 * node + 1])
