"""Near copies by SimHash fingerprints that differ in few bits.

A fingerprint is cut into blocks, three more than the largest allowed number of
differing bits, so two close fingerprints agree on at least three blocks.  Every
fingerprint is filed under each choice of three blocks; only fingerprints filed together
are compared, bit by bit.  Documents with one fingerprint are a single entry from the
start, and the entries of one file are linked as a tree: a group of n close fingerprints
costs n - 1 links, not one per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.llm.components import smallest_reachable
from lakeops.llm.frames import ship_package, stored

HASH_SEED = 42
SHARED_BLOCKS = 3


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Bitwise majority of the XXH64 hashes of all word shingles (A-Z lower-cased, repeats count)."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    last = max(len(words) - shingle_words, 0) + 1
    hashes = np.fromiter((digest(b" ".join(words[i:i + shingle_words]), HASH_SEED) for i in range(last)),
                         dtype="<u8", count=last)
    ones = np.zeros(64, dtype=np.int64)
    for lo in range(0, last, 1 << 16):
        bits = np.unpackbits(hashes[lo:lo + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else None, shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))],
                                             names=["id", "print"])
    return run


def block_masks(max_distance: int) -> list[int]:
    """Masks, as signed 64-bit numbers, of every choice of the blocks that close fingerprints share."""
    edges = np.linspace(0, 64, max_distance + SHARED_BLOCKS + 1).round().astype(int)
    blocks = [((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1) for lo, hi in zip(edges[:-1], edges[1:], strict=True)]
    masks = [sum(c) for c in combinations(blocks, SHARED_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_links(prints: np.ndarray, max_distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """A spanning forest of the pairs within ``max_distance`` bits: a fingerprint and those first reached from it.

    A reached fingerprint leaves the set still to be compared, so a dense group is
    finished after few comparisons per member.
    """
    rest = prints
    while len(rest) > 1:
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            node = front.pop()
            near = np.bitwise_count(rest ^ node) <= max_distance
            if near.any():
                found = rest[near]
                rest = rest[~near]
                front.extend(found)
                yield node, found


def _link_files(max_distance: int) -> Callable:
    """Link the fingerprints of each file; a partition holds whole files, sorted."""
    def rows(key: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        begins = np.flatnonzero(np.append(True, np.any(key[1:] != key[:-1], axis=1)))
        ends = np.append(begins[1:], len(key))
        a, b = [], []
        for lo, hi in zip(begins[ends - begins > 1], ends[ends - begins > 1], strict=True):
            for node, found in close_links(prints[lo:hi], max_distance):
                a.append(np.full(len(found), node))
                b.append(found)
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            key = np.stack([batch.column(0).to_numpy().astype(np.int64), batch.column(1).to_numpy()], axis=1)
            prints = batch.column(2).to_numpy().view(np.uint64)
            if np.array_equal(key[0], key[-1]) and held and np.array_equal(held[0][0][0], key[0]):
                held.append((key, prints))  # a file longer than a batch
                continue
            open_at = int(np.flatnonzero(np.all(key == key[-1], axis=1))[0])
            held.append((key[:open_at], prints[:open_at]))
            yield from rows(*(np.concatenate(x) for x in zip(*held, strict=True)))
            held = [(key[open_at:], prints[open_at:])]
        if held:
            yield from rows(*(np.concatenate(x) for x in zip(*held, strict=True)))
    return run


def near_copy_groups(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id of its near copies.

    Two documents are linked if their fingerprints differ in at most ``max_distance`` bits;
    a component holds all documents reachable over links.  A text with fewer words than a
    shingle hashes as one shingle; NULL and wordless texts have fingerprint zero and are
    linked like any other.  Repeated rows share a component.  A component whose ids are
    all NULL has a NULL ``component_id``.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    prints = stored(texts.mapInArrow(_fingerprints(shingle_words), texts.drop("text").schema.add("print", "long")), "fingerprints")
    entries = prints.groupBy("print").agg(F.min("id").alias("first"))
    masks = F.array(*[F.lit(m) for m in block_masks(max_distance)])
    filed = (entries.select("print", F.posexplode(masks).alias("choice", "mask"))
                    .select("choice", F.col("print").bitwiseAND(F.col("mask")).alias("blocks"), "print"))
    links = (filed.repartition("choice", "blocks").sortWithinPartitions("choice", "blocks")
                  .mapInArrow(_link_files(max_distance), "a bigint, b bigint").distinct())
    roots = smallest_reachable(links).withColumnRenamed("node", "print")
    grouped = stored(entries.join(roots, "print", "left").select("print", "first", F.coalesce("root", "print").alias("root")),
                     "print-roots")
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component"))
    components = stored(grouped.join(smallest, "root").select("print", "component"), "print-components")
    return prints.join(components, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def one_per_group(docs: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """``docs`` without near copies: of each group the document with the smallest id stays, once.

    ``settings`` go to ``near_copy_groups``.  Rows with a NULL id cannot be told apart by
    it, so they all stay.
    """
    groups = near_copy_groups(docs, id_col=id_col, **settings)
    first = groups.filter(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    known, unknown = docs.filter(F.col(f"`{id_col}`").isNotNull()), docs.filter(F.col(f"`{id_col}`").isNull())
    return known.join(first, id_col, "left_semi").dropDuplicates([id_col]).select(docs.columns).unionByName(unknown)
