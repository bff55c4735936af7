"""Find each beat shape's approximate nearest neighbours among shapes with the same lead number in other records.

The search uses an inverted file (IVF) index. Each shape is assigned to the *cell* of its nearest centroid, and each
query probes its nearest cells. The centroids are a bounded random sample sent to every task, so cell assignment needs
no shuffle. Nearby cells are grouped into a *shard*, and a query is shuffled to a shard once, however many cells it
probes there.

The number of probes is calibrated on the data: a sample of audit queries is searched by brute force, and the probe
count is chosen so that they reach the target recall.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from waveframe.functions.arrow import (
    map_groups,
    map_matrices,
    run_bounds,
    summarize_matrices,
    to_matrix,
)
from waveframe.model import BEAT_KEYS
from waveframe.operators.joins import lookup_join
from waveframe.operators.series import explode_samples
from waveframe.sources.scratch import materialize
from waveframe.tuning import get_tuning_config

NUM_MATCHES = 5
TARGET_RECALL = 0.97

# Audit queries sampled per doubling of a lead number's shape count.
_RECALL_SAMPLE_SIZE = 40
# Maximum number of distance matrix entries a task holds at a time.
_MAX_DISTANCES_PER_BATCH = 1 << 20
# Caps on the centroids per lead number: a multiple of sqrt(shape count), above which selecting cells costs more than
# searching them, and an absolute limit on what is sent to a task. Cells exceed ``cell_shapes`` when either cap applies.
_CENTRES_PER_ROOT, _MOST_CENTRES = 4, 1 << 15

_SHARD_KEY = ["lead_no", "shard"]


class _Candidates(NamedTuple):
    """Candidate shapes for a search. A ``closed`` candidate is excluded for queries from the same record."""

    shapes: np.ndarray
    records: np.ndarray | int = 0
    closed: np.ndarray | bool = True


class _CellIndex(NamedTuple):
    """The non-empty cells of one lead number. A cell containing only one record is skipped by that record's queries."""

    centres: _Candidates
    numbers: np.ndarray
    shards: np.ndarray


def similar_beats(
    shapes: DataFrame, matches: int = NUM_MATCHES, recall: float = TARGET_RECALL
) -> DataFrame:
    """Return up to ``matches`` neighbours per shape, ranked by ``match_rank``, with their exact Euclidean ``distance``.

    Fewer are returned only if fewer candidates exist. ``shapes`` is read several times and should be materialized.
    """
    config = get_tuning_config(shapes)
    shard_size = max(config.local_shapes // 4, 1)
    shapes = shapes.select(
        *BEAT_KEYS,
        "shape",
        (pmod(xxhash64(*BEAT_KEYS), lit(1 << 53)) / float(1 << 53)).alias("draw"),
    )
    lead_stats = shapes.groupBy("lead_no").agg(F.count("*"), F.min("draw")).collect()

    samples = _sample_by_lead(
        shapes,
        lead_stats,
        lambda n: min(
            n / config.cell_shapes, _CENTRES_PER_ROOT * math.sqrt(n), _MOST_CENTRES
        ),
    )
    centres = {
        lead_no: np.unique(sample, axis=0) for lead_no, (sample, _) in samples.items()
    }
    points = map_matrices(
        shapes,
        partial(_assign_cell, centres=centres),
        "cell int",
        [*BEAT_KEYS, "shape"],
    )
    points = materialize(
        points.withColumn("id", monotonically_increasing_id()), "numbered-shapes"
    )
    members = _drop_excess_duplicates(points, matches)
    index = _build_index(members, centres, shard_size)

    audit = _sample_by_lead(
        shapes, lead_stats, lambda n: _RECALL_SAMPLE_SIZE * math.log2(n)
    )
    queries = _route_queries_to_shards(
        points, index, _estimate_num_probes(audit, members, index, matches, recall)
    )
    tiles = _split_into_tiles(
        queries.unionByName(_assign_members_to_shards(members, index)),
        3 * shard_size,
        shard_size,
    )
    packed_tiles = tiles.selectExpr(
        "*", "array(id, record_id, beat_idx, bigint(asks), size(cells)) AS points"
    )
    pair_cols = ["id", "record_id", "beat_idx", "match_record_id", "match_beat_idx"]
    output_schema = ", ".join(
        [*(f"{name} array<bigint>" for name in pair_cols), "distance array<double>"]
    )
    tile_matches = map_groups(
        packed_tiles,
        [*_SHARD_KEY, "tile_row", "tile_column"],
        [],
        partial(_match_tile, count=matches),
        output_schema,
    )

    rank = F.row_number().over(
        Window.partitionBy("id").orderBy(
            "distance", "match_record_id", "match_beat_idx"
        )
    )
    ranked = (
        explode_samples(tile_matches, ["lead_no"])
        .withColumn("match_rank", rank)
        .filter(col("match_rank") <= matches)
    )
    return ranked.select(
        *BEAT_KEYS, "match_rank", "match_record_id", "match_beat_idx", "distance"
    )


def _sample_by_lead(
    shapes: DataFrame, lead_stats: Sequence[Row], count: Callable[[int], float]
) -> dict[int, list[np.ndarray]]:
    """Sample about ``count(num_rows)`` rows per lead number, at least one, and collect their shapes and record IDs."""
    threshold = lit(None)
    for lead_no, num_rows, min_draw in lead_stats:
        threshold = when(
            col("lead_no") == lead_no, max(count(num_rows) / num_rows, min_draw)
        ).otherwise(threshold)
    return _collect_by_lead(
        shapes.filter(col("draw") <= threshold).select("lead_no", "shape", "record_id")
    )


def _collect_by_lead(df: DataFrame) -> dict[int, list[np.ndarray]]:
    """Collect a DataFrame of bounded size to the driver as column arrays, grouped by its first column."""
    if not len(table := df.toArrow()):
        return {}
    lead_no, *columns = (to_matrix(column.combine_chunks()) for column in table.columns)
    return {
        lead: [column[mask] for column in columns]
        for lead, mask in _iter_lead_masks(lead_no)
    }


def _drop_excess_duplicates(points: DataFrame, matches: int) -> DataFrame:
    """Cap the copies of identical shapes, such as flat lines. A few from two or more records satisfy any query."""
    retained = points.selectExpr(
        "id", *BEAT_KEYS, "struct(xxhash64(shape), xxhash64(1, shape)) AS digest"
    )
    for group_keys, max_copies in (
        (["lead_no", "digest", "record_id"], matches),
        (["lead_no", "digest"], 2 * matches),
    ):
        row_number = F.row_number().over(
            Window.partitionBy(group_keys).orderBy("record_id", "beat_idx")
        )
        retained = retained.withColumn("place", row_number).filter(
            col("place") <= max_copies
        )
    excess_ids = materialize(
        points.select("id").join(retained, "id", "left_anti"), "surplus"
    )
    return lookup_join(points, excess_ids, ["id"], "id", "left_anti")


def _build_index(
    members: DataFrame, centres: dict[int, np.ndarray], shard_size: int
) -> dict[int, _CellIndex]:
    is_single_record = F.min("record_id") == F.max("record_id")
    cell_stats = members.groupBy("lead_no", "cell").agg(
        F.count("*"), F.min("record_id"), is_single_record
    )
    index = {}
    for lead_no, (cell_ids, cell_sizes, *record_info) in _collect_by_lead(
        cell_stats
    ).items():
        cell_centres = centres[lead_no][cell_ids]
        shards = np.zeros(len(cell_ids), int)
        for shard, indices in enumerate(
            _split_into_shards(
                np.arange(len(cell_ids)), cell_centres, cell_sizes, shard_size
            )
        ):
            shards[indices] = shard
        index[lead_no] = _CellIndex(
            _Candidates(cell_centres, *record_info), cell_ids, shards
        )
    return index


def _split_into_shards(
    indices: np.ndarray, centres: np.ndarray, cell_sizes: np.ndarray, limit: int
) -> Iterator[np.ndarray]:
    """Bisect the cells along their principal axis until each shard has fewer than ``limit`` members or a single cell."""
    if len(indices) == 1 or cell_sizes[indices].sum() < limit:
        yield indices
        return
    centred = centres[indices] - centres[indices].mean(axis=0)
    principal_axis = np.linalg.eigh(
        np.nan_to_num(centred.T @ centred, posinf=0, neginf=0)
    ).eigenvectors[:, -1]
    indices = indices[np.argsort(centred @ principal_axis)]
    cumulative_sizes = cell_sizes[indices].cumsum()
    for half in np.split(
        indices, [max(cumulative_sizes.searchsorted(cumulative_sizes[-1] / 2), 1)]
    ):
        yield from _split_into_shards(half, centres, cell_sizes, limit)


def _estimate_num_probes(
    audit: dict,
    members: DataFrame,
    index: dict[int, _CellIndex],
    matches: int,
    recall: float,
) -> int:
    """Estimate how many cells each query must probe for the audit queries to reach the target ``recall``."""
    output_schema = "asker array<int>, cell array<int>, distance array<double>"
    candidates = summarize_matrices(
        members,
        ["lead_no"],
        partial(_brute_force_search, audit=audit, count=matches),
        output_schema,
    )
    rank = F.row_number().over(
        Window.partitionBy("lead_no", "asker").orderBy("distance", "cell")
    )
    true_neighbours = (
        explode_samples(candidates, ["lead_no"])
        .withColumn("rank", rank)
        .filter(col("rank") <= matches)
    )
    cell_ranks = []
    for lead_no, (query_ids, neighbour_cells) in _collect_by_lead(
        true_neighbours.select("lead_no", "asker", "cell")
    ).items():
        lead_index = index[lead_no]
        cell_positions = dict(zip(lead_index.numbers, range(len(lead_index.numbers))))
        distance_rows = (
            row
            for distances in _iter_distance_batches(*audit[lead_no], lead_index.centres)
            for row in distances
        )
        for query_id, row in enumerate(distance_rows):
            cell_ranks += [
                (row <= row[cell_positions[cell]]).sum()
                for cell in neighbour_cells[query_ids == query_id]
            ]
    # Every eligible cell contains a shape from another record, so ``matches`` probes always yield enough candidates.
    return max(int(np.quantile(cell_ranks or [0], recall, method="higher")), matches)


def _route_queries_to_shards(
    points: DataFrame, index: dict[int, _CellIndex], num_probes: int
) -> DataFrame:
    """Return one row per query and target shard, with the ``cells`` to probe in that shard."""
    passthrough_cols = ["id", *BEAT_KEYS, "shape"]
    kernel = partial(_nearest_cells, index=index, count=num_probes)
    routed = map_matrices(
        points, kernel, "cells array<int>, shards array<int>", passthrough_cols
    )
    shard_queries = routed.selectExpr(
        "*", "explode(array_remove(array_distinct(shards), -1)) AS shard"
    )
    cells_expr = "filter(cells, (cell, i) -> shards[i] = shard) AS cells"
    return shard_queries.selectExpr(
        *passthrough_cols, "shard", cells_expr, "true AS asks"
    )


def _assign_members_to_shards(
    members: DataFrame, index: dict[int, _CellIndex]
) -> DataFrame:
    rows = [
        (lead, *pair)
        for lead, lead_index in index.items()
        for pair in zip(lead_index.numbers.tolist(), lead_index.shards.tolist())
    ]
    shard_lookup = members.sparkSession.createDataFrame(
        rows, "lead_no int, cell int, shard int"
    )
    assigned = members.join(broadcast(shard_lookup), ["lead_no", "cell"])
    return assigned.selectExpr(
        "* EXCEPT (cell)", "array(cell) AS cells", "false AS asks"
    )


def _split_into_tiles(points: DataFrame, height: int, width: int) -> DataFrame:
    """Split each shard's query-by-member matrix into bounded tiles, so large or hot shards do not cause skew."""
    tile_counts = points.groupBy(_SHARD_KEY).agg(
        expr(f"count_if(asks) div {height} + 1 AS n_rows"),
        expr(f"count_if(NOT asks) div {width} + 1 AS n_columns"),
    )
    id_hash = "xxhash64(id)"
    # Safe to broadcast: there are no more shards than centroids.
    return (
        points.join(broadcast(materialize(tile_counts, "tiling")), _SHARD_KEY, "left")
        .selectExpr(
            "*",
            f"explode(if(asks, array(pmod({id_hash}, n_rows)), sequence(0, n_rows - 1))) AS tile_row",
        )
        .selectExpr(
            "*",
            f"explode(if(asks, sequence(0, n_columns - 1), array(pmod({id_hash}, n_columns)))) AS tile_column",
        )
    )


def _iter_lead_masks(lead_no: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    return ((lead, lead_no == lead) for lead in np.unique(lead_no).tolist())


def _iter_distance_batches(
    shapes: np.ndarray, record_ids: np.ndarray, candidates: _Candidates
) -> Iterator[np.ndarray]:
    """Yield batches of squared distances to the candidates, minus a per-row constant. Excluded pairs are inf."""
    batch_size = max(_MAX_DISTANCES_PER_BATCH // len(candidates.shapes), 1)
    squared_norms = np.vecdot(candidates.shapes, candidates.shapes)
    for start in range(0, len(shapes), batch_size):
        is_excluded = (
            record_ids[start : start + batch_size, None] == candidates.records
        ) & candidates.closed
        yield np.where(
            is_excluded,
            np.inf,
            squared_norms
            - 2 * shapes[start : start + batch_size] @ candidates.shapes.T,
        )


def _top_k_smallest(distances: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    # Copy the slice, because a view would keep the full index matrix in memory.
    indices = distances.argpartition(min(count, distances.shape[1]) - 1, axis=1)[
        :, :count
    ].copy()
    return indices, np.take_along_axis(distances, indices, axis=1)


def _find_nearest_candidates(
    shapes: np.ndarray, record_ids: np.ndarray, candidates: _Candidates, count: int
) -> Iterator[np.ndarray]:
    """Return the indices of each shape's ``count`` nearest candidates and their :func:`_iter_distance_batches` values."""
    return map(
        np.concatenate,
        zip(
            *(
                _top_k_smallest(batch, count)
                for batch in _iter_distance_batches(shapes, record_ids, candidates)
            )
        ),
    )


def _assign_cell(lead_no, record_id, shape, *, centres):
    cell = np.zeros((len(shape), 1), int)
    for lead, mask in _iter_lead_masks(lead_no):
        cell[mask], _ = _find_nearest_candidates(
            shape[mask], record_id[mask], _Candidates(centres[lead], closed=False), 1
        )
    return (cell.ravel(),)


def _nearest_cells(lead_no, record_id, shape, *, index, count):
    """Return each shape's ``count`` nearest cells and their shards. The shard is -1 where no eligible cell remains."""
    cells, shards = np.full((2, len(shape), count), -1)
    for lead, mask in _iter_lead_masks(lead_no):
        indices, distances = _find_nearest_candidates(
            shape[mask], record_id[mask], index[lead].centres, count
        )
        cells[mask, : indices.shape[1]] = index[lead].numbers[indices]
        shards[mask, : indices.shape[1]] = np.where(
            distances == np.inf, -1, index[lead].shards[indices]
        )
    return cells, shards


def _brute_force_search(lead_no, record_id, cell, shape, *, audit, count):
    indices, distances = _find_nearest_candidates(
        *audit[lead_no[0]], _Candidates(shape, record_id), count
    )
    hits = np.nonzero(distances != np.inf)
    yield hits[0], cell[indices[hits]], distances[hits]


def _match_tile(points, cells, shape, *, count):
    ids, record_ids, beat_indices, is_query, n_cells = points.reshape(-1, 5).T
    shapes = shape.reshape(len(ids), -1)
    cell_order = cells.argsort()
    best_rows = np.zeros((len(ids), count), int)
    best_distances = np.full((len(ids), count), np.inf)
    for rows in np.split(
        np.repeat(np.arange(len(ids)), n_cells)[cell_order],
        run_bounds(cells[cell_order])[1:-1],
    ):
        queries = rows[is_query[rows] == 1]
        members = rows[is_query[rows] == 0]
        if len(queries) and len(members):
            indices, cell_distances = _find_nearest_candidates(
                shapes[queries],
                record_ids[queries],
                _Candidates(shapes[members], record_ids[members]),
                count,
            )
            top_k, best_distances[queries] = _top_k_smallest(
                np.hstack([best_distances[queries], cell_distances]), count
            )
            best_rows[queries] = np.take_along_axis(
                np.hstack([best_rows[queries], members[indices]]), top_k, axis=1
            )
    for neighbour_rows, distances in zip(best_rows.T, best_distances.T):
        query_rows = np.flatnonzero(distances != np.inf)
        match_rows = neighbour_rows[query_rows]
        distance = np.linalg.norm(shapes[query_rows] - shapes[match_rows], axis=1)
        yield ids[query_rows], record_ids[query_rows], beat_indices[
            query_rows
        ], record_ids[match_rows], beat_indices[match_rows], distance
