"""Exact search for the vectors with the highest inner products, as a Voronoi join.

A few vectors serve as pivots, and every vector and query belongs to its nearest one.
Small summaries per pivot tell how good the matches of a group of queries are at least
and how good a vector at a given distance from its pivot can be at most.  A vector is sent only
to the groups where it may be among the best.  Each task then holds one bounded
group of queries while its share of the vectors streams past, and the tasks' best matches
are merged.

Comparing by distance works because the inner product of q and x is (|q|^2 + |x|^2 - |q - x|^2) / 2:
for one query, the best x has the greatest |x|^2 - |q - x|^2.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeops.llm.frames import ship_package
from lakeops.llm.vectors import as_matrix, is_usable, longest
from lakeops.llm.words import mix

PIVOTS = 64
GROUP_ENTRIES = 1 << 22  # vector entries of the queries that one task holds
BLOCK_ROWS = 1 << 20  # vectors that one task reads, at most about
STEP_CELLS = 1 << 22  # scores computed at once


def whole(lists: pa.Array, width: int, scale: int) -> np.ndarray:
    """Vectors as whole numbers: each entry times ``scale``, rounded down and held within 62 bits."""
    return np.clip(np.floor(as_matrix(lists, width).astype(float) * scale), -(2.0**62), 2.0**62)


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (rows * rows).sum(axis=1)[:, None] + (pivots * pivots).sum(axis=1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _near_pivots(pivots: np.ndarray, scale: int, keep: int) -> Callable:
    """Per task and pivot: how many vectors belong to it, how far the farthest is, and the ``keep`` nearest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, radius = np.zeros(len(pivots), dtype=np.int64), np.zeros(len(pivots))
        near = np.zeros(0, dtype=[("pivot", "i8"), ("away", "f8"), ("id", "i8"), ("square", "f8")])
        for batch in batches:
            rows = whole(batch.column(1), pivots.shape[1], scale)
            away = _distances(rows, pivots)
            own = away.argmin(axis=1)
            new = np.zeros(len(rows), dtype=near.dtype)
            new["pivot"], new["away"], new["id"] = own, away[np.arange(len(rows)), own], batch.column(0).to_numpy()
            new["square"] = (rows * rows).sum(axis=1)
            count += np.bincount(own, minlength=len(pivots))
            np.maximum.at(radius, own, new["away"])
            near = np.concatenate([near, new])
            near = near[np.lexsort((near["id"], near["away"], near["pivot"]))]
            near = near[np.arange(len(near)) - np.searchsorted(near["pivot"], near["pivot"]) < keep]
        starts = np.searchsorted(near["pivot"], np.arange(len(pivots) + 1))
        for pivot in np.flatnonzero(count):
            part = near[starts[pivot]:starts[pivot + 1]]
            nearest = pa.array([[{"away": a, "id": i, "square": s} for _, a, i, s in part.tolist()]],
                               pa.list_(pa.struct([("away", pa.float64()), ("id", pa.int64()), ("square", pa.float64())])))
            yield pa.RecordBatch.from_arrays([pa.array([int(pivot)]), pa.array([int(count[pivot])]), pa.array([radius[pivot]]), nearest],
                                             names=["pivot", "n", "radius", "near"])
    return run


@dataclass
class Cells:
    """What is known of the vectors around each pivot."""

    count: np.ndarray
    radius: np.ndarray
    near: list[tuple[int, float, int, float]]  # pivot, distance, id and squared length of the nearest vectors

    @staticmethod
    def of(vectors: DataFrame, pivots: np.ndarray, scale: int, keep: int) -> Cells:
        found = vectors.mapInArrow(_near_pivots(pivots, scale, keep), "pivot bigint, n bigint, radius double, "
                                   "near array<struct<away: double, id: bigint, square: double>>")
        sizes = found.groupBy("pivot").agg(F.sum("n").alias("n"), F.max("radius").alias("radius")).collect()
        order = Window.partitionBy("pivot").orderBy("away", "id")
        near = found.select("pivot", F.inline("near")).withColumn("place", F.row_number().over(order)).filter(F.col("place") <= keep)
        count, radius = np.zeros(len(pivots), dtype=np.int64), np.zeros(len(pivots))
        for r in sizes:
            count[r.pivot], radius[r.pivot] = r.n, r.radius
        return Cells(count, radius, [(r.pivot, r.away, r.id, r.square) for r in near.collect()])


def least_values(apart: np.ndarray, radius: np.ndarray, near: list[tuple[int, float, int, float]], k: int) -> np.ndarray:
    """Per pivot: |x|^2 - |q - x|^2 of the k-th best match of any of its queries is at least this.

    One more vector is asked for, since a query is no match of its own.
    """
    if not near:
        return np.full(len(apart), -np.inf)
    pivot, away, ids, squares = (np.array(c) for c in zip(*near, strict=True))
    values = squares - (radius[:, None] + apart[:, pivot] + away) ** 2
    out = np.full(len(apart), -np.inf)
    for i, row in enumerate(values):
        order = np.argsort(-row)
        _, first = np.unique(ids[order], return_index=True)
        if len(first) > k:
            out[i] = row[order[np.sort(first)[k]]]
    return out


def group_cells(apart: np.ndarray, count: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """First group, number of groups for each pivot's queries, and the number of all groups.

    Going from pivot to nearest pivot, neighbours share a group while they fit; the queries of
    a pivot that has too many are dealt over several groups.
    """
    first, parts = np.zeros(len(count), dtype=np.int64), np.ones(len(count), dtype=np.int64)
    left, at, group, held = set(np.flatnonzero(count).tolist()), 0, 0, 0
    while left:
        at = min(left, key=lambda j: (apart[at, j], j))
        left.remove(at)
        parts[at] = -(-count[at] // capacity)
        if held and held + count[at] > capacity:
            group, held = group + 1, 0
        first[at] = group
        held += count[at]
        if parts[at] > 1:
            group, held = group + int(parts[at]), 0
    return first, parts, group + bool(held)


def _keep_best(scores: np.ndarray, ids: np.ndarray, asked: np.ndarray, best: tuple[np.ndarray, np.ndarray]) -> None:
    """Take the scores (query by vector) into the best ones so far; ties go to smaller ids."""
    top, who = best
    query, vector = np.nonzero(scores >= top[:, -1:])
    better = (scores[query, vector] > top[query, -1]) | (ids[vector] < who[query, -1]) | (who[query, -1] == _NOBODY)
    better &= ids[vector] != asked[query]
    query, vector = query[better], vector[better]
    if not len(query):
        return
    changed = np.unique(query)
    held = np.flatnonzero(who[changed].ravel() != _NOBODY)
    q = np.concatenate([np.repeat(changed, top.shape[1])[held], query])
    s = np.concatenate([top[changed].ravel()[held], scores[query, vector].astype(np.int64)])
    i = np.concatenate([who[changed].ravel()[held], ids[vector]])
    order = np.lexsort((i, -s, q))
    q, s, i = q[order], s[order], i[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    kept = place < top.shape[1]
    top[q[kept], place[kept]], who[q[kept], place[kept]] = s[kept], i[kept]


_NOBODY = np.iinfo(np.int64).min  # place without a match yet
_LEAST = -(1 << 63) + 1


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors; beyond 64 bits they are held at the limits."""
    bound = np.linalg.norm(queries, axis=1).max(initial=0) * np.linalg.norm(rows, axis=1).max(initial=0)
    if bound < 1 << 24:  # no partial sum is longer than the type's mantissa
        return queries.astype(np.float32) @ rows.astype(np.float32).T
    if bound < 1 << 53:
        return queries @ rows.T
    exact = np.frompyfunc(int, 1, 1)
    return np.clip(exact(queries) @ exact(rows).T, _LEAST, (1 << 63) - 1).astype(np.int64)


def _solve(width: int, scale: int, k: int) -> Callable:
    """Best ``k`` matches per query; rows arrive sorted by tile, a tile's queries before its vectors."""
    def answers(tile: list[tuple[np.ndarray, np.ndarray]], best) -> Iterator[pa.RecordBatch]:
        if best:
            query, place = np.nonzero(best[1] != _NOBODY)
            yield pa.RecordBatch.from_arrays([pa.array(tile[0][0][query]), pa.array(best[1][query, place]), pa.array(best[0][query, place])],
                                             names=["query_id", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, asked, best, seen = None, [], None, 0
        for batch in batches:
            tiles, is_vector = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(tiles) != 0) | (np.diff(is_vector.astype(np.int8)) != 0)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(tiles)], strict=True):
                if lo == hi:
                    continue
                if tiles[lo] != now:
                    yield from answers(asked, best)
                    now, asked, best, seen = tiles[lo], [], None, 0
                ids, rows = batch.column(2)[lo:hi].to_numpy(), whole(batch.column(3)[lo:hi], width, scale)
                if not is_vector[lo]:
                    asked.append((ids, rows))
                    continue
                if not asked:
                    continue
                if best is None:
                    asked = [(np.concatenate([a for a, _ in asked]), np.concatenate([r for _, r in asked]))]
                    best = np.full((len(asked[0][0]), k), -(1 << 63)), np.full((len(asked[0][0]), k), _NOBODY)
                at = 0
                while at < len(ids):  # short steps first, since almost everything is among the best so far
                    step = min(max(64, seen), max(1, STEP_CELLS // len(asked[0][0])))
                    _keep_best(_products(asked[0][1], rows[at:at + step]), ids[at:at + step], asked[0][0], best)
                    at, seen = at + step, seen + step
        yield from answers(asked, best)
    return run


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, pivots: int = PIVOTS,
                group_entries: int = GROUP_ENTRIES, block_rows: int = BLOCK_ROWS, id_col: str = "vec_id",
                vec_col: str = "embedding") -> DataFrame:
    """(``query_id``, ``rank``, ``id_col``, ``score``): the ``k`` vectors with the highest inner product per query.

    Entries are rounded down to multiples of 1 / ``scale``, and ``score`` is the inner
    product of the resulting whole numbers.  Ties go to the smaller id.  A row never matches a query of
    the same id.  Rows without an id, and vectors that are NULL or hold a NULL or non-finite
    entry, take no part.  Shorter vectors end in zeros.  Ids are whole numbers; an id that several rows share
    can match once per row, and as a query it counts once, with the greatest vector.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def usable(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{vec_col}`").alias("vector"))
        return rows.filter(F.col("id").isNotNull() & is_usable("vector"))

    rows, asked = usable(vectors), usable(queries).groupBy("id").agg(F.max("vector").alias("vector"))
    width = max(longest(rows, "vector"), longest(asked, "vector"))
    chosen = rows.orderBy(F.xxhash64("id"), "id", "vector").limit(pivots).select("vector").toArrow().column(0).combine_chunks()
    points = np.unique(whole(chosen, width, scale), axis=0) if len(chosen) else np.zeros((1, width))
    apart = _distances(points, points)
    of_rows, of_queries = Cells.of(rows, points, scale, k + 1), Cells.of(asked, points, scale, 0)
    least = least_values(apart, of_queries.radius, of_rows.near, k)
    first, parts, groups = group_cells(apart, of_queries.count, max(1, group_entries // max(width, 1)))
    n, wanted = int(of_rows.count.sum()), max(1, int(of_queries.count.sum()))
    # Enough blocks for all cores, but never so many that the copied queries outgrow the copied vectors.
    spread = min(-(-int(spark.conf.get("spark.sql.shuffle.partitions")) // max(groups, 1)), n * max(groups, 1) // wanted)
    blocks = max(1, -(-n // block_rows), spread)
    member = np.zeros((len(points), max(groups, 1)), dtype=bool)
    for cell in np.flatnonzero(of_queries.count):
        member[cell, first[cell]:first[cell] + parts[cell]] = True

    def dealt(batches: Iterator[pa.RecordBatch], is_vector: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, entries = batch.column(0).to_numpy(), whole(batch.column(1), width, scale)
            away, mark = _distances(entries, points), mix(ids.view(np.uint64))
            own = away.argmin(axis=1)
            if is_vector:  # to each group where the vector may be among the best
                gap = np.maximum(apart[own] - of_queries.radius - away[np.arange(len(own)), own][:, None], 0)
                squares = (entries * entries).sum(axis=1)[:, None]
                row, group = np.nonzero((squares - gap * gap >= least - 1e-6 * (squares + np.abs(least))) @ member)
                tile = group * blocks + (mark[row] % np.uint64(blocks)).astype(np.int64)
            else:  # to each block of its group
                group = first[own] + (mark % parts[own].astype(np.uint64)).astype(np.int64)
                row, tile = np.repeat(np.arange(len(own)), blocks), np.add.outer(group * blocks, np.arange(blocks)).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(tile), pa.array(np.full(len(row), is_vector)), *batch.take(pa.array(row)).columns],
                                             names=["tile", "is_vector", "id", "vector"])

    kind = rows.schema["vector"].dataType.simpleString()
    schema = f"tile bigint, is_vector boolean, id bigint, vector {kind}"
    sent = (asked.select("id", F.col("vector").cast(kind).alias("vector")).mapInArrow(lambda b: dealt(b, False), schema)
                 .union(rows.mapInArrow(lambda b: dealt(b, True), schema)))
    tasks = min(groups * blocks, 1 << 15) or 1
    tiles = sent.repartitionById(tasks, (F.col("tile") % tasks).cast("int")).sortWithinPartitions("tile", "is_vector")
    found = tiles.mapInArrow(_solve(width, scale, k), "query_id bigint, id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
