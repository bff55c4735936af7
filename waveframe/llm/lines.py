"""Fuzzy line deduplication by edit distance, using a join on deletion neighbourhoods.

Two lines are within ``k`` edits if and only if deleting characters from both leaves the same *variant* at a cost of at
most ``k``, where two deletions at the same gap of the variant count once, as a substitution. See Bocek, Hunt and
Stiller, "Fast similarity search in large dictionaries" (2007).
"""

from collections.abc import Iterator
from itertools import chain, combinations, islice
from math import comb
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    arrow_udf,
    bit_get,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    get,
    greatest,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from waveframe.functions.arrow import map_rows
from waveframe.llm.corpus import (
    deduplicate_by_key,
    repartition_if_small,
    stored,
    select_texts,
)
from waveframe.llm.joins import filter_duplicate_groups, skewed_join
from waveframe.operators.joins import bloom_prefilter
from waveframe.tuning import get_fan_out_task_count

_LINE_KEYS = ["doc_id", "line_no"]
_MATCH_KEYS = ["match_doc_id", "match_line_no"]

# Number of a line's variants hashed per batch.
_VARIANT_BATCH_SIZE = 1 << 16


def duplicate_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Return ``doc_id, line_no, match_doc_id, match_line_no, distance`` for each duplicate of an earlier line.

    Two lines are duplicates if at most ``max_edits`` character insertions, deletions or substitutions turn one into
    the other. Lines are ordered by ``doc_id``, then ``line_no``, and the earlier line may itself be a duplicate. The
    match is the line's first exact occurrence, or otherwise the earliest line within ``max_edits``. Lines are split on
    line feeds and numbered from 0.

    Variants are generated only for distinct lines that share a long substring with another, as no others can match. A
    line of ``n`` characters has about ``n ** max_edits / max_edits!`` variants, so high limits suit short lines only.

    Blank lines, including null and empty texts, are never duplicates; all other lines are compared regardless of
    length. Rows with a null id are dropped, and rows that share an id count as one document (see
    :func:`deduplicate_by_key`). Other columns are ignored, and empty input gives empty output.
    """
    return _match_duplicate_lines(select_texts(deduplicate_by_key(docs)), max_edits)


def remove_duplicate_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove each document's :func:`duplicate_lines` and return ``doc_id, n_lines``, the removed line numbers as
    ``removed_lines``, and the remaining ``text``. A null or empty text counts as one blank line.
    """
    texts = select_texts(deduplicate_by_key(docs))
    duplicates = stored(
        _match_duplicate_lines(texts, max_edits).select(*_LINE_KEYS), "repeated-lines"
    )
    removed_by_doc = duplicates.groupBy("doc_id").agg(
        sort_array(collect_list("line_no")).alias("removed_lines")
    )
    doc_lines = texts.join(removed_by_doc, "doc_id", "left").select(
        "doc_id",
        split("text", "\n").alias("lines"),
        coalesce("removed_lines", array()).alias("removed_lines"),
    )
    retained_line_nos = array_except(
        sequence(lit(0), F.size("lines") - 1), "removed_lines"
    )
    text = array_join(
        transform(retained_line_nos, lambda line_no: get("lines", line_no)), "\n"
    )
    return doc_lines.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        "removed_lines",
        text.alias("text"),
    )


def edit_distance(a: str, b: str, threshold: int) -> int:
    """Return the Levenshtein distance if it is at most ``threshold``, otherwise some value above ``threshold``.

    Runtime is linear in the string length. Spark's built-in function is quadratic even when given a threshold.
    """
    prefix_length = len(commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    if not (a and b and threshold):
        return max(len(a), len(b))
    return 1 + min(
        edit_distance(*suffixes, threshold - 1)
        for suffixes in ((a[1:], b[1:]), (a[1:], b), (a, b[1:]))
    )


def _match_duplicate_lines(texts: DataFrame, max_edits: int) -> DataFrame:
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    digest = unhex(substring(sha2("line", 256), 1, 32)).alias("digest")
    signatures = stored(
        _explode_lines(repartition_if_small(texts)).select(
            *_LINE_KEYS, digest, _blocking_hashes(max_edits).alias("parts")
        ),
        "lines",
    )
    distinct = stored(
        signatures.groupBy("digest")
        .agg(
            F.min(struct(*_LINE_KEYS, "parts")).alias("first"), count("*").alias("size")
        )
        .select("digest", "size", "first.*"),
        "distinct-lines",
    )
    originals = (
        distinct.filter("size > 1")
        .select("digest", *_LINE_KEYS)
        .toDF("digest", *_MATCH_KEYS)
    )
    exact_matches = skewed_join(
        signatures.select("digest", *_LINE_KEYS),
        originals,
        ["digest"],
        _LINE_KEYS,
        sizes=distinct,
    )
    exact_matches = exact_matches.filter(_match_is_earlier()).select(
        *_LINE_KEYS, *_MATCH_KEYS, lit(0).alias("distance")
    )

    blocking_keys = distinct.select(*_LINE_KEYS, explode("parts").alias("part"))
    candidates = (
        filter_duplicate_groups(blocking_keys, ["part"], _LINE_KEYS)
        .groupBy("doc_id")
        .agg(collect_set("line_no").alias("numbers"))
    )
    candidates = stored(candidates, "suspect-lines")
    candidate_lines = (
        bloom_prefilter(texts, candidates, "doc_id")
        .join(candidates, "doc_id")
        .select("doc_id", "numbers", split("text", "\n").alias("lines"))
        .withColumn("line_no", explode("numbers"))
        .select(*_LINE_KEYS, get("lines", col("line_no")).alias("line"))
    )
    return exact_matches.unionByName(
        _find_near_duplicates(stored(candidate_lines, "suspect-texts"), max_edits)
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(btrim("line", lit(" \t\v\f\r")) != "")


def _match_is_earlier() -> Column:
    return array(*_MATCH_KEYS) < array(*_LINE_KEYS)


def _blocking_hashes(max_edits: int) -> Column:
    """Return segment hashes to use as blocking keys. Any two lines within ``max_edits`` share at least one.

    At least one of ``max_edits + 1`` disjoint segments of the shorter line must be unedited. The first segment is
    anchored to the start, the last to the end, and those in between shift by at most ``max_edits``.
    """
    hashes = []
    for length_diff in range(max_edits + 1):
        size = greatest(
            floor((length("line") - length_diff) / (max_edits + 1)), lit(0)
        ).cast("int")
        segments = [(0, F.left("line", size)), (max_edits, F.right("line", size))]
        for segment_no in range(1, max_edits):
            starts = (
                greatest(segment_no * size + shift + 1, lit(1))
                for shift in range(-max_edits, max_edits + 1)
            )
            segments += [
                (segment_no, substring("line", start, size)) for start in starts
            ]
        hashes += [xxhash64(lit(segment_no), text) for segment_no, text in segments]
    return array_distinct(array(*hashes))


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Match each of the distinct ``lines`` to the earliest preceding line within ``max_edits``, if there is one."""

    @arrow_udf("int")
    def compute_distances(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            [
                edit_distance(a.as_py(), b.as_py(), max_edits)
                for a, b in zip(left, right)
            ],
            pa.int32(),
        )

    pairs = stored(_find_candidate_pairs(lines, max_edits), "line-pairs")
    with_match = skewed_join(
        pairs, lines.toDF(*_MATCH_KEYS, "match"), _MATCH_KEYS, _LINE_KEYS
    )
    # Mark the UDF as nondeterministic so Spark does not evaluate it again for the filter.
    return (
        with_match.join(lines, _LINE_KEYS)
        .withColumn("distance", compute_distances.asNondeterministic()("line", "match"))
        .filter(col("distance") <= max_edits)
        .groupBy(*_LINE_KEYS)
        .agg(F.min(struct(*_MATCH_KEYS, "distance")).alias("earliest"))
        .select(*_LINE_KEYS, "earliest.*")
    )


def _find_candidate_pairs(lines: DataFrame, max_edits: int) -> DataFrame:
    """Pair each line with earlier lines that share a deletion variant.

    Lines that produce a variant with the same substituted gaps and the same number of other deletions are equivalent
    candidates. Only the earliest is joined, so the pair count grows linearly rather than quadratically.
    """
    variants = _generate_deletion_variants(
        lines.repartition(get_fan_out_task_count(lines), *_LINE_KEYS), max_edits
    )
    shared_variants = filter_duplicate_groups(
        variants, ["variant"], [*_LINE_KEYS, "gaps"]
    )
    subset_masks = sequence(lit(0), F.pow(2, F.size("gaps")).cast("int") - 1)
    alignments = stored(
        shared_variants.withColumn("subset", explode(subset_masks))
        .withColumn(
            "substituted", F.filter("gaps", lambda _, i: bit_get("subset", i) == 1)
        )
        .select(
            *_LINE_KEYS,
            "variant",
            "substituted",
            (F.size("gaps") - F.size("substituted")).alias("deleted")
        ),
        "variants",
    )
    join_keys = ["variant", "substituted"]
    earliest = alignments.groupBy(*join_keys, "deleted").agg(
        F.min(struct(*_LINE_KEYS)).alias("first")
    )
    candidates = earliest.select(*join_keys, "deleted", "first.*").toDF(
        *join_keys, "inserted", *_MATCH_KEYS
    )
    cost = F.size("substituted") + col("deleted") + col("inserted")
    joined = skewed_join(alignments, candidates, join_keys, _LINE_KEYS)
    return (
        joined.filter((cost <= max_edits) & _match_is_earlier())
        .select(*_LINE_KEYS, *_MATCH_KEYS)
        .distinct()
    )


def _generate_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return a row with the ``variant`` hash and its ``gaps`` for each way to delete up to ``max_edits`` characters."""

    def hash_variants(line: str) -> Iterator[tuple]:
        codes = np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        ) + np.uint64(1)
        size = len(codes)
        # The hash is the sum of character codes times random per-position weights. Each deletion shifts the rest of the
        # line left by one weight, so prefix sums for each shift give any variant's hash in a few operations.
        weights = np.random.PCG64(0).random_raw(size + max_edits)
        shifted_weights = (
            weights[max_edits - shift :][:size] for shift in range(max_edits + 1)
        )
        prefix_sums = [
            np.append(np.uint64(0), np.cumsum(codes * weight))
            for weight in shifted_weights
        ]
        for deletions in range(max_edits + 1):
            combos = combinations(range(size), deletions)
            n_variants = comb(size, deletions)
            for batch_start in range(0, n_variants, _VARIANT_BATCH_SIZE):
                n_rows = min(_VARIANT_BATCH_SIZE, n_variants - batch_start)
                positions = np.fromiter(
                    chain.from_iterable(islice(combos, n_rows)), np.int32
                ).reshape(n_rows, deletions)
                hashes = np.full(n_rows, prefix_sums[deletions][size])
                for shift, position in enumerate(positions.T):
                    hashes += (
                        prefix_sums[shift][position]
                        - prefix_sums[shift + 1][position + 1]
                    )
                yield deletions, hashes.view(np.int64), (
                    positions - np.arange(deletions)
                ).ravel()

    batches = map_rows(
        lines,
        hash_variants,
        "deletions int, hashes array<long>, all_gaps array<int>",
        keep=_LINE_KEYS,
    )
    variants = batches.select("*", posexplode("hashes").alias("row", "variant"))
    gaps = array(
        *(
            get("all_gaps", col("row") * col("deletions") + gap)
            for gap in range(max(max_edits, 1))
        )
    )
    return variants.select(
        *_LINE_KEYS, "variant", F.slice(gaps, 1, col("deletions")).alias("gaps")
    )
