"""Fill-in-the-middle training texts, rearranged in place.

A text is cut after whole lines into prefix, middle and suffix.  Each part gets a mark in
front, and two neighbouring blocks of the marked text change places, so that a model
reading left to right sees prefix and suffix before it writes the middle.  Exchanging
blocks by reversing each and then both needs no second copy of the text, and the same
exchange the other way round restores it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.llm.frames import packed, ship_package, unpacked
from lakeops.llm.words import slices

# Marks of prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")


def exchange(data: bytearray, lo: int, mid: int, hi: int) -> None:
    """Swap the neighbouring blocks ``data[lo:mid]`` and ``data[mid:hi]`` by three reversals."""
    view = np.frombuffer(data, dtype=np.uint8)
    for a, b in ((lo, mid), (mid, hi), (lo, hi)):
        view[a:b] = view[a:b][::-1]


def line_ends(text: bytes) -> np.ndarray:
    """0 and the end of each line; a last line may lack its line feed."""
    ends = np.flatnonzero(np.frombuffer(text, dtype=np.uint8) == 10) + 1
    if text and not text.endswith(b"\n"):
        ends = np.append(ends, len(text))
    return np.insert(ends, 0, 0)


def _characters(text: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(text, dtype=np.int8) >= -64))  # all but continuation bytes


def arrange(text: bytes, draws: tuple[int, int, int, int], share: int, suffix_first: int,
            marks: tuple[bytes, bytes, bytes]) -> tuple[bytes, int, str, int | None, int | None]:
    """The rearranged text, its lines, its form, and the characters of prefix and middle.

    ``draws`` are random numbers: two cuts, whether to rearrange at all, and the order.
    """
    ends = line_ends(text)
    n = len(ends) - 1
    if not text or draws[2] % 100 >= share or any(m in text for m in marks):
        return text, n, "plain", None, None
    lo, hi = sorted(int(ends[d % (n + 1)]) for d in draws[:2])
    before, after, between = marks
    data = bytearray(text)
    for at, mark in ((hi, after), (lo, between), (0, before)):
        data[at:at] = mark
    middle = lo + len(before)
    suffix = hi + len(before) + len(between)
    form = "spm" if draws[3] % 100 < suffix_first else "psm"
    exchange(data, 0 if form == "spm" else middle, suffix, len(data))
    return bytes(data), n, form, _characters(text[:lo]), _characters(text[lo:hi])


def restore(output: bytes, form: str | None, marks: tuple[bytes, bytes, bytes]) -> bytes:
    """The text that ``arrange`` was given."""
    if form not in ("psm", "spm"):
        return output
    data = bytearray(output)
    before, after, between = marks
    if form == "spm":
        exchange(data, 0, data.find(before), len(data))
    else:
        exchange(data, data.find(after), data.find(between), len(data))
    for mark in (after, between, before):
        at = data.find(mark)
        del data[at:at + len(mark)]
    return bytes(data)


def _encoded(marks: tuple[str, str, str]) -> tuple[bytes, bytes, bytes]:
    """The marks as bytes; refused if one could begin inside another, since they could then not be told apart."""
    if len(set(marks)) != 3 or any(not m or any(m[0] in other[1:] for other in marks) for m in marks):
        raise ValueError("marks must differ, and their first characters may not occur later in any mark")
    return tuple(m.encode() for m in marks)


def _draws(seed: int, key: str | None) -> tuple[int, int, int, int]:
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return tuple(int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))


def _changed(rows: DataFrame, change: Callable[[pa.RecordBatch], list[pa.Array]], schema: str) -> DataFrame:
    """Replace all columns but the last, ``rest``, a few texts at a time."""
    names = [part.split()[0] for part in schema.split(", ")] + ["rest"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([*change(part), part.column("rest")], names=names)

    return rows.mapInArrow(run, f"{schema}, rest {rows.schema['rest'].dataType.simpleString()}")


def fill_in_middle(docs: DataFrame, seed: int = 7, share: int = 100, suffix_first: int = 50, marks: tuple[str, str, str] = MARKS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with rearranged texts and ``n_lines``, ``form``, ``prefix_chars`` and ``middle_chars``.

    ``share`` percent of the texts are rearranged, of these ``suffix_first`` percent with
    the suffix in front (form ``spm``: suffix, prefix, middle), the others as ``psm``.
    The cuts follow from ``seed`` and the id alone, so repeated rows agree.  Empty texts
    and texts that hold a mark stay as they are (form ``plain``, no part lengths); a NULL
    text becomes empty, and a NULL id counts as an empty one.
    """
    ship_package(docs.sparkSession)
    coded = _encoded(marks)

    def change(part: pa.RecordBatch) -> list[pa.Array]:
        made = [arrange(text or b"", _draws(seed, key), share, suffix_first, coded)
                for text, key in zip(part.column("text").to_pylist(), part.column("key").to_pylist(), strict=True)]
        types = [pa.binary(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        return [pa.array([m[i] for m in made], t) for i, t in enumerate(types)]

    rows = packed(docs, text=text_col).select(F.col("text").cast("binary").alias("text"), "rest")
    key = F.col("rest").getField(id_col).cast("string")
    made = _changed(rows.select("text", key.alias("key"), "rest"), change,
                    "text binary, n_lines bigint, form string, prefix_chars bigint, middle_chars bigint")
    return unpacked(made.withColumn("text", F.col("text").cast("string")), docs.columns, {"text": text_col},
                    {c: F.col(c) for c in ("n_lines", "form", "prefix_chars", "middle_chars")})


def restore_texts(arranged: DataFrame, marks: tuple[str, str, str] = MARKS, text_col: str = "text") -> DataFrame:
    """``arranged`` with the original texts, rebuilt from the rearranged ones and the column ``form``."""
    ship_package(arranged.sparkSession)
    coded = _encoded(marks)

    def change(part: pa.RecordBatch) -> list[pa.Array]:
        pairs = zip(part.column("text").to_pylist(), part.column("form").to_pylist(), strict=True)
        return [pa.array([restore(text or b"", form, coded) for text, form in pairs], pa.binary())]

    rows = packed(arranged, text=text_col).select(F.col("text").cast("binary").alias("text"), "rest")
    back = _changed(rows.select("text", F.col("rest.form").alias("form"), "rest"), change, "text binary")
    return unpacked(back.withColumn("text", F.col("text").cast("string")), arranged.columns, {"text": text_col}, {})
