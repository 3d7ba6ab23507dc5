"""Cut passages that an earlier document already holds.

A window is ``size`` consecutive words of one document.  Every word covered by a window
that also occurs in a document with a smaller id is removed.  Most windows occur once,
so they are never shuffled:

1. Each window is filed under its anchor, the smallest hash among its short word runs.
   Equal windows have equal anchors, and neighbouring windows mostly share theirs.
   Every partition counts its anchors in a sketch of fixed width; the sketches are
   merged block by block.  A merged count is never below the number of documents that
   hold the window.
2. Only windows whose merged count is two or more are grouped exactly, by 96 hash bits,
   to find the smallest document id that holds each.

The merged sketch is the only thing every task receives; its size is fixed by
``CELL_BITS``.  More anchors than cells (about 22 words each) only let more windows
through to step 2, they lose none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.llm.frames import packed, ship_package, stored, unpacked
from lakeops.llm.words import Words, find_words, mix, slices, windows

ANCHOR_WORDS = 8
SKETCH_ROWS = 2
CELL_BITS = 27  # cells per sketch row, as a power of two
BLOCK_BITS = 16
_SECOND_BASE = 0xD1342543DE82EF95
_FLUSH_CELLS = 1 << 22


def sliding_min(values: np.ndarray, span: int) -> np.ndarray:
    """Smallest of each ``span`` consecutive values."""
    if len(values) < span:
        return values[:0]
    width = 1
    while 2 * width <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    extra = span - width
    return np.minimum(values[:len(values) - extra], values[extra:]) if extra else values


def anchored(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and anchor of every window."""
    window, at = windows(hashes, first, size)
    run = min(ANCHOR_WORDS, size)
    gram, gram_at = windows(hashes, first, run)
    everywhere = np.full(len(hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
    everywhere[gram_at] = gram
    return window, at, sliding_min(everywhere, size - run + 1)[at]


def _cells(anchors: np.ndarray) -> np.ndarray:
    """The sketch cells of each anchor, one column per sketch row."""
    rows = [(mix(anchors + np.uint64(r)) >> np.uint64(64 - CELL_BITS)) + np.uint64(r << CELL_BITS)
            for r in range(SKETCH_ROWS)]
    return np.stack(rows, axis=1).astype(np.uint32)


def _sketch_rows(cells: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """A partition's sketch as one row per touched block: its cells, each at most twice."""
    found = np.sort(np.concatenate(cells))
    keep = np.ones(len(found), dtype=bool)
    keep[2:] = found[2:] != found[:-2]
    found = found[keep]
    blocks, begin = np.unique(found >> BLOCK_BITS, return_index=True)
    parts = np.split((found & ((1 << BLOCK_BITS) - 1)).astype("<u2"), begin[1:])
    yield pa.RecordBatch.from_arrays([pa.array(blocks.astype(np.int32)), pa.array([p.tobytes() for p in parts], pa.binary())],
                                     names=["block", "cells"])


def _count_anchors(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, held = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column(1))
                _, at, anchor = anchored(words.hashes(), words.first, size)
                if not len(at):
                    continue
                begins = np.ones(len(at), dtype=bool)  # one count for neighbouring windows with one anchor
                begins[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1) | np.isin(at[1:], words.first)
                cells.append(_cells(anchor[begins]).ravel())
                held += len(cells[-1])
                if held > _FLUSH_CELLS:
                    yield from _sketch_rows(cells)
                    cells, held = [], 0
        if cells:
            yield from _sketch_rows(cells)
    return run


def _merge_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for block, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            once, twice = seen.setdefault(block, (np.zeros(1 << BLOCK_BITS, bool), np.zeros(1 << BLOCK_BITS, bool)))
            found = np.frombuffer(cells, "<u2")
            twice[found[1:][found[1:] == found[:-1]]] = True
            twice[found[once[found]]] = True
            once[found] = True
    if seen:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.int32()), pa.array([np.packbits(t).tobytes() for _, t in seen.values()], pa.binary())],
            names=["block", "cells"])


def repeated_cells(texts: DataFrame, size: int) -> np.ndarray:
    """The merged sketch: a bit per cell, set where the count is two or more."""
    merged = (texts.mapInArrow(_count_anchors(size), "block int, cells binary")
                   .repartition(64, "block").mapInArrow(_merge_sketches, "block int, cells binary"))
    bits = np.zeros(SKETCH_ROWS << (CELL_BITS - 3), dtype=np.uint8)
    width = 1 << (BLOCK_BITS - 3)
    for row in merged.toLocalIterator():
        bits[row.block * width:(row.block + 1) * width] = np.frombuffer(row.cells, np.uint8)
    return bits


def _maybe_repeated(words: Words, size: int, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both hashes and the row of each window whose sketch count is two or more, once per row."""
    hashes = words.hashes()
    window, at, anchor = anchored(hashes, words.first, size)
    cells = _cells(anchor)
    hit = np.all((bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1, axis=1) if len(at) else np.zeros(0, bool)
    window, at = window[hit], at[hit]
    row = np.searchsorted(words.first, at, side="right") - 1
    _, pick = np.unique(mix(window + row.astype(np.uint64)), return_index=True)
    second, _ = windows(hashes, words.first, size, _SECOND_BASE) if len(pick) else (window, None)
    return window[pick], second[hit][pick] if len(pick) else second[:0], row[pick]


def _list_windows(size: int, sketch) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                one, two, row = _maybe_repeated(find_words(part.column(1)), size, sketch.value)
                if len(one):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(one.view(np.int64)), pa.array((two >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                         part.column(0).take(pa.array(row))], names=["one", "two", "id"])
    return run


def _cut(size: int) -> Callable:
    """Drop the words covered by a row's repeated windows, each with the white space after it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column(1))
                texts, gone = part.column(1), part.column(3)
                removed = np.zeros(part.num_rows, dtype=np.int64)
                rows = np.flatnonzero(gone.is_valid().to_numpy(zero_copy_only=False))
                if len(rows):
                    window, at = windows(words.hashes(), words.first, size)
                    bound = np.searchsorted(at, words.first)
                    new = texts.cast(pa.binary()).to_pylist()
                    for r in rows:
                        lo, hi = words.first[r], words.first[r + 1]
                        mine = slice(bound[r], bound[r + 1])
                        hit = at[mine][np.isin(window[mine], gone[int(r)].values.to_numpy().view(np.uint64))] - lo
                        step = np.zeros(hi - lo + 1, dtype=np.int64)
                        np.add.at(step, hit, 1)
                        np.add.at(step, hit + size, -1)
                        out = np.cumsum(step[:-1]) > 0
                        removed[r] = out.sum()
                        edges = np.append(words.starts[lo:hi], words.starts[lo] + len(new[r]))
                        lengths = np.diff(edges)
                        lengths[-1] = words.ends[hi - 1] - words.starts[hi - 1]
                        raw = words.data[words.starts[lo]:words.ends[hi - 1]]
                        new[r] = raw[np.repeat(~out, lengths)].tobytes()
                    texts = pa.array(new, pa.binary()).view(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), texts, part.column(2), pa.array(words.counts()), pa.array(removed)],
                    names=["id", "text", "rest", "n_words", "n_removed"])
    return run


def cut_repeats(docs: DataFrame, size: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated windows cut from the text, plus ``n_words`` (before) and ``n_removed``.

    Ids are whole numbers.  A NULL or empty text has no words and stays as it is, and so
    does every text without a repeated window.  Rows with one id count as one document,
    so they never take words from each other; rows with a NULL id lose and take nothing.
    Columns named like the two new ones are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    names = {"id": id_col, "text": text_col}
    texts = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("id"),
                        F.col(f"`{text_col}`").alias("text")).filter("id IS NOT NULL AND text IS NOT NULL")
    sketch = spark.sparkContext.broadcast(repeated_cells(texts, size))
    found = texts.mapInArrow(_list_windows(size, sketch), "one bigint, two int, id bigint")
    owners = stored(found.groupBy("one", "two").agg(F.min("id").alias("owner"), F.max("id").alias("last"))
                         .filter("owner < last").drop("last"), "window-owners")
    gone = (found.join(owners, ["one", "two"]).filter("id > owner")
                 .groupBy("id").agg(F.collect_list("one").alias("gone")))
    rows = packed(docs, **names).withColumn("key", F.col("id").cast("bigint"))
    joined = rows.join(gone.withColumnRenamed("id", "key"), "key", "left").select("id", "text", "rest", "gone")
    schema = joined.drop("gone").schema.add("n_words", "long").add("n_removed", "long")
    return unpacked(joined.mapInArrow(_cut(size), schema), docs.columns, names,
                    {"n_words": F.col("n_words"), "n_removed": F.col("n_removed")})
