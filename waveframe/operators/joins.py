"""Lookup joins by record or series that avoid data skew from long records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr

from waveframe.functions.columns import floor_div
from waveframe.sources.scratch import materialize
from waveframe.tuning import get_tuning_config

# Upper bound on the size of a hash table row with a key and one small value.
_LOOKUP_ROW_BYTES = 128
# Bits per bitmap row (64 words of 64 bits), and an upper bound on that row's size in a hash table.
_BITMAP_ROW_BITS = 64 * 64
_BITMAP_ROW_BYTES = 2048


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    index: str,
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which must be unique on ``keys``, salting by blocks of the integer column ``index``.

    Each lookup row is replicated once per existing block, so salting adds no overhead for short records (the majority).
    Finding the blocks rescans ``rows`` unless ``source``, a cheaper table with the same keys and index, is provided.
    """
    salt = floor_div(index, get_tuning_config(rows).salt_rows).alias("_salt")
    salted_keys = (rows if source is None else source).select(*keys, salt).distinct()
    # Force sort-merge joins: Spark estimates arrays as single values and might otherwise broadcast a large side.
    salted_lookup = salted_keys.join(lookup.hint("merge"), list(keys))
    return (
        rows.select("*", salt)
        .join(salted_lookup.hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], index: str, how: str
) -> DataFrame:
    """Count a narrow ``lookup`` table and use a broadcast join if it is small, otherwise a :func:`salted_join`."""
    if lookup.count() * _LOOKUP_ROW_BYTES <= get_tuning_config(rows).broadcast_bytes:
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, index, how)


def broadcast_if_small(lookup: DataFrame, fallback_hint: str = "merge") -> DataFrame:
    """Count a narrow table and apply a broadcast hint if it is small, otherwise ``fallback_hint``.

    AQE would also detect a small table, but only after it has started shuffling the other side.
    """
    is_small = (
        lookup.count() * _LOOKUP_ROW_BYTES <= get_tuning_config(lookup).broadcast_bytes
    )
    return lookup.hint("broadcast" if is_small else fallback_hint)


def stream_lookup_join(
    stream: DataFrame, lookup: DataFrame, keys: Sequence[str], index: str
) -> DataFrame:
    """Perform an inner :func:`lookup_join` as a stream-static join, so stateful operators can follow it.

    Future blocks are unknown, so a ``lookup`` too large to broadcast is replicated for every possible salt.
    It is snapshotted when the query starts so that it cannot grow beyond its measured size.
    """
    config = get_tuning_config(stream)
    lookup = materialize(lookup, "lookup")
    if lookup.count() * _LOOKUP_ROW_BYTES <= config.broadcast_bytes:
        return stream.join(broadcast(lookup), list(keys))
    salted_stream = stream.withColumn(
        "_salt", expr(f"pmod(hash({index}), {config.stream_salts})")
    )
    salted_lookup = lookup.withColumn(
        "_salt", expr(f"explode(sequence(0, {config.stream_salts - 1}))")
    )
    return salted_stream.join(salted_lookup.hint("merge"), [*keys, "_salt"]).drop(
        "_salt"
    )


def bloom_prefilter(
    rows: DataFrame, filter_keys: DataFrame, key: str, n_bits: int | None = None
) -> DataFrame:
    """Drop rows whose ``key`` is definitely not in ``filter_keys``, without a shuffle. An exact join must follow.

    Broadcasts a bitmap of key hashes of at most ``n_bits`` bits, by default sized to fit in ``broadcast_bytes`` for any
    number of keys. The false positive rate rises as the bitmap fills. Empty words are omitted, so a word is located
    by counting the non-empty words before it in its row.
    """
    n_bits = (
        n_bits
        or max(get_tuning_config(rows).broadcast_bytes // _BITMAP_ROW_BYTES, 1)
        * _BITMAP_ROW_BITS
    )
    slot = f"pmod(xxhash64(try_cast(`{key}` AS {rows.schema[key].dataType.simpleString()})), {n_bits})"
    row = f"{slot} div {_BITMAP_ROW_BITS}"
    word = f"int({slot} div 64 % 64)"
    bit = f"int({slot} % 64)"
    masks = filter_keys.selectExpr(
        f"{row} AS _row", f"{word} AS word", f"shiftleft(1L, {bit}) AS mask"
    )
    words = masks.groupBy("_row", "word").agg(bit_or("mask").alias("mask"))
    bitmap = words.groupBy("_row").agg(
        expr("bit_or(shiftleft(1L, word)) AS _used"),
        expr("sort_array(collect_list(struct(word, mask))).mask AS _words"),
    )
    stored_word = f"get(_words, bit_count(_used & ~shiftleft(-1L, {word})))"
    is_set = f"getbit(_used, {word}) = 1 AND getbit({stored_word}, {bit}) = 1"
    return rows.join(broadcast(bitmap), expr(f"{row} = _row AND {is_set}"), "semi")
