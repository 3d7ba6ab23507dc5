"""Benchmark items that documents quote, also reworded or edited.

Four words of an item, in a row or with a word between the second and the third, serve as a seed if
chance would hardly produce them.  The second form survives where every third word was changed.  A document
holding a seed is cut to the passage around it, seeds and items meet in an equi-join,
and Smith-Waterman alignment of the passage with the item decides.  Words are compared
without regard to capitals and ASCII punctuation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.llm.frames import ship_package, stored
from lakeops.llm.words import PLAIN, find_words, mix, slices

SEED_SHAPES = ((0, 1, 2, 3), (0, 1, 3, 4))  # places of a seed's words
SEED_SPAN = 5
MAX_CHANCE = 1e-9  # of a seed at a given place, from the items' own word frequencies
MIN_SCORE = 0.5
MATCH, MISMATCH, GAP = 2, -1, 1
FILTER_BITS = 27


def alignment(passage: np.ndarray, item: np.ndarray) -> float:
    """Best Smith-Waterman score of two word sequences, as a share of the item's score with itself."""
    if not len(item) or not len(passage):
        return 0.0
    slope = GAP * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1, dtype=np.int64), 0
    for word in item:
        new = np.maximum(row - GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(new + slope) - slope  # gaps within the item's word
        best = max(best, int(row.max()))
    return best / (MATCH * len(item))


def word_seeds(hashes: np.ndarray, first: np.ndarray, shape: int) -> tuple[np.ndarray, np.ndarray]:
    """Seed and first word of every place within one row where a seed of that shape fits."""
    places = SEED_SHAPES[shape]
    fits = np.arange(len(hashes)) + places[-1] < np.repeat(first[1:], np.diff(first))
    at = np.flatnonzero(fits)
    seeds = np.full(len(at), shape, dtype=np.uint64)
    for place in places:
        seeds = mix(seeds + hashes[at + place])
    return seeds, at


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words = find_words(part.column(1), PLAIN)
            lists = pa.ListArray.from_arrays(pa.array(words.first.astype(np.int32)), pa.array(words.hashes().view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column(0), lists], names=["item", "words"])


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for item, words, chances in zip(*batch.columns, strict=True):
            hashes, logs = words.values.to_numpy().view(np.uint64), chances.values.to_numpy()
            found = []
            for shape, places in enumerate(SEED_SHAPES):
                seeds, at = word_seeds(hashes, np.array([0, len(hashes)]), shape)
                chance = sum(logs[at + place] for place in places)
                limit = max(np.log(MAX_CHANCE), np.median(chance)) if len(at) else 0.0  # an item's rarer half always serves
                found.append(seeds[chance <= limit + 1e-9])
            rare = np.unique(np.concatenate(found))
            yield pa.RecordBatch.from_arrays([pa.array([item.as_py()] * len(rare), item.type), pa.array(rare.view(np.int64))],
                                             names=["item", "seed"])


def rare_seeds(items: DataFrame) -> DataFrame:
    """(item, seed): the items' seeds that are unlikely by chance, given how often each word occurs in all items."""
    single = items.select("item", F.posexplode("words").alias("i", "word"))
    counts = single.groupBy("word").agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 1
    chances = (single.join(counts, "word").groupBy("item").agg(F.sort_array(F.collect_list(F.struct("i", "word", "n"))).alias("w"))
                     .select("item", F.col("w.word").alias("words"), F.transform("w.n", lambda n: F.log(n / total)).alias("chances")))
    item = items.schema["item"].dataType.simpleString()
    return chances.mapInArrow(_seeds, f"item {item}, seed bigint")


def _marked(seeds: np.ndarray, at: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The seeds whose cell of the filter is set."""
    cells = seeds >> np.uint64(64 - FILTER_BITS)
    hit = np.flatnonzero((marks[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1)
    return seeds[hit], at[hit]


def _passages(marks, reach: int) -> Callable:
    """The words around possible seeds, once for neighbouring ones, with those seeds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column(1), PLAIN)
                hashes = words.hashes()
                hits = [_marked(*word_seeds(hashes, words.first, shape), marks.value) for shape in range(len(SEED_SHAPES))]
                seeds, at = (np.concatenate(both) for both in zip(*hits, strict=True))
                if not len(at):
                    continue
                order = np.argsort(at, kind="stable")
                seeds, at = seeds[order], at[order]
                row = np.searchsorted(words.first, at, side="right") - 1
                begin = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (at[1:] - at[:-1] > reach)))
                end = np.append(begin[1:], len(at))
                spans = [(max(at[b] - reach, words.first[row[b]]), min(at[e - 1] + SEED_SPAN + reach, words.first[row[b] + 1]))
                         for b, e in zip(begin, end, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row[begin])), pa.array([int(lo - words.first[r]) for (lo, _), r in zip(spans, row[begin], strict=True)], pa.int64()),
                     pa.array([np.unique(seeds[b:e]).view(np.int64) for b, e in zip(begin, end, strict=True)], pa.list_(pa.int64())),
                     pa.array([hashes[lo:hi].view(np.int64) for lo, hi in spans], pa.list_(pa.int64()))],
                    names=["id", "at", "seeds", "passage"])
    return run


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [alignment(p.values.to_numpy(), w.values.to_numpy()) for p, w in zip(batch.column(3), batch.column(4), strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(scores, pa.float64())], names=["id", "item", "at", "score"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, item, ``score``, ``at_word``) of each document that holds a benchmark item.

    ``score`` is 1 for a whole copy, and about the share of the item that is left in an edited or
    partial one; pairs below ``min_score`` are not returned.  ``at_word`` is where the
    passage with the best score begins, counted in words.  Items of fewer than four words, which
    ordinary texts hold by chance, match nothing, nor do NULL texts and NULL ids.  Repeated rows give no further pairs.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = benchmark.select(F.col(f"`{item_col}`").alias("item"), F.lower(f"`{item_text_col}`").alias("text")).dropna().distinct()
    item_type = texts.schema["item"].dataType.simpleString()
    items = stored(texts.mapInArrow(_item_words, f"item {item_type}, words array<bigint>")
                        .withColumn("item", F.struct("item", F.xxhash64("words").alias("version"))), "benchmark-words")
    seeds = stored(rare_seeds(items), "benchmark-seeds")
    longest = items.agg(F.max(F.size("words"))).first()[0] or 0
    bits = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)  # the filter's size does not depend on the benchmark's
    cells = seeds.select(F.shiftrightunsigned("seed", 64 - FILTER_BITS).alias("cell")).distinct()
    cells = cells.toArrow().column(0).to_numpy()
    np.bitwise_or.at(bits, cells >> 3, (1 << (cells & 7)).astype(np.uint8))
    marks = spark.sparkContext.broadcast(bits)
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.lower(f"`{text_col}`").alias("text")).dropna()
    id_type = rows.schema["id"].dataType.simpleString()
    passages = stored(rows.mapInArrow(_passages(marks, longest), f"id {id_type}, at bigint, seeds array<bigint>, passage array<bigint>")
                          .withColumn("mark", F.xxhash64("passage")), "seeded-passages")
    pairs = (passages.select("id", "at", "mark", F.explode("seeds").alias("seed")).join(seeds, "seed")
                     .select("id", "at", "mark", "item").distinct())
    compared = (pairs.join(passages.select("id", "at", "mark", "passage").dropDuplicates(["id", "at", "mark"]), ["id", "at", "mark"])
                     .join(items, "item").select("id", F.col("item.item").alias("item"), "at", "passage", "words"))
    scored = compared.mapInArrow(_align, f"id {id_type}, item {item_type}, at bigint, score double").filter(F.col("score") >= min_score)
    best = scored.groupBy("id", "item").agg(F.max(F.struct("score", (-F.col("at")).alias("back"))).alias("best"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.score", (-F.col("best.back")).alias("at_word"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """``docs`` without those that hold a benchmark item; ``settings`` go to ``find_leaks``.  Rows with a NULL id stay."""
    found = find_leaks(docs, benchmark, id_col=id_col, **settings).select(id_col).distinct()
    return docs.join(found, id_col, "left_anti").select(docs.columns)
