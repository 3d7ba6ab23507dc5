"""Token ids of a corpus in shard files, with constant-time access by document key.

``pages`` holds the raw ids: documents in ascending key order, cut into shards and pages;
a page is one packed run of little-endian ids and the offsets of its documents, and no
document crosses a page.  ``index`` maps each key to its page and offset through minimal perfect hash
functions: keys are dealt into buckets of a few thousand, and each bucket stores bit
arrays that give its n keys the slots 0 to n - 1, a fingerprint per slot to refuse unknown
keys, and the slots' locations.  Both are Parquet folders, written by Spark's committer.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.llm.chunks import ChunkEncoder, joinable
from lakeops.llm.frames import ship_package
from lakeops.llm.words import mix, slices

PAGE_BYTES = 1 << 20
BUCKET_KEYS = 4096
TEXT_BYTES = 8 << 20  # text encoded at a time
CHUNK_MEMORY = 64 << 20  # bytes of text chunks and their ids that a worker remembers
END_ID = 0
PAGE_SCHEMA = "shard int, page int, width int, ids binary, keys array<bigint>, starts array<bigint>"
_LEVEL_ROOM = 2  # bits per key still without a slot
_PLACE = np.dtype([("shard", "<i4"), ("page", "<i4"), ("start", "<i8"), ("n", "<i8")])


@lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[ChunkEncoder, int]:
    """Chunk encoder of a tokenizer file and its bytes per id."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # a text that spells out a special token is ordinary text
    width = 2 if tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4
    vocabulary = tokenizer.get_vocab()
    opens = np.zeros(max(vocabulary.values()) + 1, dtype=bool)  # tokens that start with a space, which the file writes as "Ġ"
    opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True

    def packed(texts: list[str], ends: Callable[[np.ndarray, list[int]], np.ndarray]) -> pa.Array:
        coded = [found.ids for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(coded), dtype=f"<u{width}")
        offsets = np.concatenate([[0], ends(ids, [len(c) for c in coded])]).astype(np.int64) * width
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(ids)])

    def encode(texts: pa.Array) -> pa.Array:
        return packed(texts.to_pylist(), lambda ids, sizes: np.cumsum(sizes))

    def encode_chunks(chunks: pa.Array) -> pa.Array:
        # Most chunks hold no further space, so they are encoded many at a time and told apart by the one before them.
        joint = joinable(chunks)
        some = chunks.filter(joint)
        groups = pa.ListArray.from_arrays(pa.array([*range(0, len(some), 50), len(some)], pa.int32()), some)
        many = packed([" " + group for group in pc.binary_join(groups, " ").to_pylist()], lambda ids, sizes: np.append(np.flatnonzero(opens[ids])[1:], len(ids))[:len(ids)])
        if pc.all(joint).as_py():
            return many
        single = packed([" " + c for c in chunks.filter(pc.invert(joint)).to_pylist()], lambda ids, sizes: np.cumsum(sizes))
        order = np.argsort(~joint.to_numpy(zero_copy_only=False), kind="stable")
        return pa.concat_arrays([many, single]).take(pa.array(np.argsort(order)))

    return ChunkEncoder(encode, encode_chunks, CHUNK_MEMORY), width


def _as_text(column: pa.Array) -> pa.Array:
    """A column of UTF-8 bytes as text; NULL is empty, and bytes that are no text are replaced."""
    try:
        return column.cast(pa.string()).fill_null("")
    except pa.ArrowInvalid:
        return pa.array([(text or b"").decode("utf-8", "replace") for text in column.to_pylist()], pa.string())


def _fill_pages(tokenizer_file: str) -> Callable:
    def page(shard: int, number: int, width: int, parts: list[bytes], keys: list[int]) -> pa.RecordBatch:
        starts = np.cumsum([0, *[len(p) // width for p in parts]])
        values = [shard, number, width, b"".join(parts), keys, starts.tolist()]
        types = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)],
                                          names=["shard", "page", "width", "ids", "keys", "starts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, width = _encoder(tokenizer_file)
        end = END_ID.to_bytes(width, "little")
        shard, number, parts, keys, held = TaskContext.get().partitionId(), 0, [], [], 0
        for part in (part for batch in batches for part in slices(batch, "text", TEXT_BYTES)):
            for key, ids in zip(part.column(0).to_pylist(), encode(_as_text(part.column(1))), strict=True):
                ids += end
                if parts and held + len(ids) > PAGE_BYTES:
                    yield page(shard, number, width, parts, keys)
                    number, parts, keys, held = number + 1, [], [], 0
                parts.append(ids)
                keys.append(key)
                held += len(ids)
        if parts:
            yield page(shard, number, width, parts, keys)
    return run


def key_hash(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of whole-number keys; each seed gives another function."""
    return mix(mix(keys.astype(np.int64).view(np.uint64) + np.uint64(seed)) ^ np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64)))


def build_slots(keys: np.ndarray) -> list[np.ndarray]:
    """Bit arrays of a minimal perfect hash function for distinct keys.

    On each level every remaining key picks a bit; a key alone on its bit owns it, the
    others go on to the next level.  A key's slot is the number of owned bits before its own.
    """
    levels = []
    while len(keys):
        at = key_hash(keys, len(levels) + 1) % np.uint64(max(_LEVEL_ROOM * len(keys), 8))
        count = np.bincount(at.astype(np.int64), minlength=max(_LEVEL_ROOM * len(keys), 8))
        levels.append(count == 1)
        keys = keys[count[at.astype(np.int64)] > 1]
    return levels


def find_slots(keys: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Slot of each key; unknown keys get any slot, or -1."""
    slots, left, before = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys)), 0
    for i, owned in enumerate(levels):
        at = (key_hash(keys[left], i + 1) % np.uint64(len(owned))).astype(np.int64)
        hit = owned[at]
        slots[left[hit]] = before + np.cumsum(owned)[at[hit]] - 1
        before += int(owned.sum())
        left = left[~hit]
    return slots


def _pack_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bucket, entries in zip(batch.column(0), batch.column(1), strict=True):
            rows = entries.values
            keys = rows.field("key").to_numpy()
            levels = build_slots(keys)
            order = np.empty(len(keys), dtype=np.int64)
            order[find_slots(keys, levels)] = np.arange(len(keys))
            places = np.zeros(len(keys), dtype=_PLACE)
            for name in _PLACE.names:
                places[name] = rows.field(name).to_numpy()[order]
            prints = (key_hash(keys, 0) >> np.uint64(32)).astype("<u4")[order]
            yield pa.RecordBatch.from_arrays(
                [pa.array([bucket.as_py()], pa.int64()), pa.array([[len(x) for x in levels]], pa.list_(pa.int32())),
                 pa.array([[np.packbits(x).tobytes() for x in levels]], pa.list_(pa.binary())),
                 pa.array([prints.tobytes()], pa.binary()), pa.array([places.tobytes()], pa.binary())],
                names=["bucket", "sizes", "bits", "prints", "places"])


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("key"), F.lit(buckets))


def write_store(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode ``docs`` into a new store at ``path``; id 0 follows each document.

    ``tokenizer_file`` lies at the same path on every machine.  Keys are whole numbers;
    rows without one are left out, since nothing could find them.  NULL and empty texts
    hold only the end id.  Documents that share a key lie side by side (sorted by text)
    and are found as one stretch.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("key"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    (rows.filter("key IS NOT NULL").repartitionByRange("key").sortWithinPartitions("key", "text")
         .mapInArrow(_fill_pages(tokenizer_file), PAGE_SCHEMA).write.parquet(f"{path}/pages"))
    listed = _stretches(spark, path).groupBy("key").agg(
        F.min(F.struct("page", "start")).alias("at"), F.first("shard").alias("shard"), F.sum("n").alias("n"))
    buckets = listed.count() // BUCKET_KEYS + 1
    entry = F.struct("key", "shard", F.col("at.page").alias("page"), F.col("at.start").alias("start"), "n")
    (listed.groupBy(_bucket(buckets).alias("bucket")).agg(F.collect_list(entry).alias("entries"))
           .mapInArrow(_pack_buckets, "bucket bigint, sizes array<int>, bits array<binary>, prints binary, places binary")
           .withColumn("buckets", F.lit(buckets).cast("bigint")).write.parquet(f"{path}/index"))


def _stretches(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document's key, shard, page, start and number of ids; reads no ids."""
    pages = spark.read.schema(PAGE_SCHEMA).parquet(f"{path}/pages")
    return pages.select("shard", "page", "starts", F.posexplode("keys").alias("i", "key")).select(
        "key", "shard", "page", F.get("starts", F.col("i")).alias("start"),
        (F.get("starts", F.col("i") + 1) - F.get("starts", F.col("i"))).alias("n"))


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for wanted, sizes, bits, prints, places in zip(*batch.columns, strict=True):
            keys = wanted.values.to_numpy()
            levels = [np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool)
                      for n, b in zip(sizes.as_py(), bits.as_py(), strict=True)]
            slots = find_slots(keys, levels)
            known = (slots >= 0) & (np.frombuffer(prints.as_py(), "<u4")[slots] == key_hash(keys, 0) >> np.uint64(32))
            found = np.frombuffer(places.as_py(), _PLACE)[slots[known]]
            yield pa.RecordBatch.from_arrays([pa.array(keys[known]), *[pa.array(np.ascontiguousarray(found[c])) for c in _PLACE.names]],
                                             names=["key", *_PLACE.names])


def locate(keys: DataFrame, path: str) -> DataFrame:
    """(key, shard, page, start, n) of each distinct stored key in the first column of ``keys``."""
    spark = keys.sparkSession
    ship_package(spark)
    index = spark.read.parquet(f"{path}/index")
    first = index.select("buckets").first()
    wanted = keys.select(F.col(f"`{keys.columns[0]}`").cast("bigint").alias("key")).filter("key IS NOT NULL").distinct()
    asked = wanted.groupBy(_bucket(first[0] if first else 1).alias("bucket")).agg(F.collect_list("key").alias("wanted"))
    return (asked.join(index, "bucket").select("wanted", "sizes", "bits", "prints", "places")
                 .mapInArrow(_look_up, "key bigint, shard int, page int, start bigint, n bigint"))


def _slice_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, page, width, ids, starts in zip(*batch.columns, strict=True):
            data = np.frombuffer(ids.as_buffer(), dtype=f"<u{width.as_py()}").astype("<u4")
            bounds = starts.values.to_numpy()
            parts = [data[lo:hi].tobytes() for lo, hi in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard.as_py()] * len(parts), pa.int32()), pa.array([page.as_py()] * len(parts), pa.int32()),
                 pa.array(bounds[:-1]), pa.array(parts, pa.binary())], names=["shard", "page", "start", "ids"])


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """(shard, page, start, ids) of every stored document; ``ids`` are packed little-endian 32-bit numbers."""
    pages = spark.read.schema(PAGE_SCHEMA).parquet(f"{path}/pages")
    return pages.select("shard", "page", "width", "ids", "starts").mapInArrow(
        _slice_pages, "shard int, page int, start bigint, ids binary")


def fetch(keys: DataFrame, path: str) -> DataFrame:
    """(key, ids) of each distinct stored key in ``keys``: only the pages that hold them are cut up."""
    places = locate(keys, path)
    pages = keys.sparkSession.read.schema(PAGE_SCHEMA).parquet(f"{path}/pages")
    wanted = places.groupBy("shard", "page").agg(F.collect_list(F.struct("key", "start", "n")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, ids, asked in zip(*batch.columns, strict=True):
                data = np.frombuffer(ids.as_buffer(), dtype=f"<u{width.as_py()}").astype("<u4")
                rows = asked.as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["key"] for r in rows], pa.int64()),
                     pa.array([data[r["start"]:r["start"] + r["n"]].tobytes() for r in rows], pa.binary())], names=["key", "ids"])

    return pages.join(wanted, ["shard", "page"]).select("width", "ids", "wanted").mapInArrow(cut, "key bigint, ids binary")


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """(shard, page, before): ids stored in all pages before this one.  There is one row per page."""
    from pyspark.sql import Window

    sizes = (spark.read.schema(PAGE_SCHEMA).parquet(f"{path}/pages")
                  .select("shard", "page", F.element_at("starts", -1).alias("n")))
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("n").over(earlier.orderBy("shard")), F.lit(0)).alias("offset"))
    inside = F.coalesce(F.sum("n").over(earlier.partitionBy("shard").orderBy("page")), F.lit(0))
    return sizes.withColumn("inside", inside).join(offsets, "shard").select(
        "shard", "page", (F.col("offset") + F.col("inside")).alias("before"))


def default_tokenizer_file() -> str:
    """The English tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
