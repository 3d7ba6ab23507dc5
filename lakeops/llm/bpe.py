"""Byte-level BPE as a finite-state transducer, and streaming decoding.

The merges never run over a text.  They only answer whether two tokens can stand next to
each other.  From that follows the last token of every prefix of a
piece, so reading a piece is a walk: each byte leads from one state to the next and may emit
tokens.  A state remembers the bytes that a longer token could still swallow; tokens before
them are final and leave at once, so output lags by less than the longest token.  States
and arcs are made when first needed and shared by all texts of a worker process.
"""

from __future__ import annotations

import base64
import gc
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from lakeops.llm.chunks import PartEncoder
from lakeops.llm.frames import packed, ship_package, unpacked
from lakeops.llm.words import slices

# How a text is cut into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_STATES = 200_000  # about 200 MB
PIECES_KEPT = 1_200_000  # remembered with their ids, about 200 bytes each
_NEVER = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file (base64 token, space, rank per line)."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


def merged(data: bytes, ranks: dict[bytes, int], until: int = 1) -> list[bytes]:
    """Tokens after always merging the neighbours whose union has the lowest rank, leftmost first; stops at ``until`` tokens."""
    parts = [data[i:i + 1] for i in range(len(data))]
    while len(parts) > until:
        rank, i = min((ranks.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts[:-1], parts[1:], strict=True)))
        if rank == 1 << 40:
            break
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts


class _State:
    """Unfinished bytes and, for each place in them where a token may start, the tokens read up to there."""

    __slots__ = ("arcs", "paths", "pending")

    def __init__(self, pending: bytes, paths: tuple):
        self.pending = pending  # bytes since the first open start
        self.paths = paths  # (start in pending, last token before it, tokens not yet emitted)
        self.arcs: dict[int, tuple[_State, tuple[int, ...]]] = {}


class Transducer:
    """Compiled merges; ``encode`` gives the token ids of one piece."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._parts: dict[bytes, tuple[tuple, tuple]] = {}
        self._open = {token[:n] for token in ranks for n in range(1, len(token))}
        self._reset()

    def _reset(self) -> None:
        for state in getattr(self, "_states", {}).values():
            state.arcs.clear()  # states lead to each other in circles, which would keep all of them
        self._start = _State(b"", ((0, b"", ()),))
        self._states = {(b"", self._start.paths): self._start}

    def _edges(self, token: bytes) -> tuple[tuple, tuple]:
        """The parts that begin, and those that end, ``token`` while it is merged: (part, made at, gone at).

        Times are ranks: a merge happens once all lower ones have.  A token that its own
        merges do not make has no parts.
        """
        known = self._parts.get(token)
        if known is None:
            if len(token) == 1:
                known = (((token, -1, _NEVER),),) * 2
            else:
                split = merged(token, self._ranks, 2)
                sides = [self._edges(part) for part in split]
                if len(split) != 2 or split[0] + split[1] not in self._ranks or not all(s[0] for s in sides):
                    known = ((), ())
                else:
                    made = max(self._ranks[token], sides[0][0][0][1], sides[1][0][0][1])
                    known = tuple(((token, made, _NEVER), *[(p, a, min(b, made)) for p, a, b in sides[i][i]]) for i in (0, 1))
            self._parts[token] = known
        return known

    def _fits(self, before: bytes, token: bytes) -> bool:
        """Whether the merges leave ``token`` whole and apart from the token before it.

        They do unless a part ending one and a part beginning the other exist together
        and merge before either grows.
        """
        begins = self._edges(token)[0]
        if not before or not begins:
            return bool(begins)
        ranks = self._ranks
        for left, left_made, left_gone in self._edges(before)[1]:
            for right, right_made, right_gone in begins:
                rank = ranks.get(left + right)
                if rank is not None and max(rank, left_made, right_made) < left_gone and max(rank, left_made, right_made) <= right_gone:
                    return False
        return True

    def _arc(self, state: _State, byte: int) -> tuple[_State, tuple[int, ...]]:
        seen, here, paths = state.pending + bytes((byte,)), None, []
        for path in state.paths:
            start, last, tokens = path
            token = seen[start:]
            if here is None:  # the one token that can end here
                rank = self._ranks.get(token)
                if rank is not None and self._fits(last, token):
                    here = (len(seen), token, (*tokens, rank))
            if token in self._open:
                paths.append(path)
        if here is None:
            raise ValueError(f"no token for byte {byte}")
        ends, final = here[2], len(here[2])  # tokens that all open paths share are final
        for _, _, tokens in paths:
            shared = 0
            while shared < min(final, len(tokens)) and tokens[shared] == ends[shared]:
                shared += 1
            final = shared
        paths.append(here)
        cut = paths[0][0]
        key = (seen[cut:], tuple((start - cut, last, tokens[final:]) for start, last, tokens in paths))
        to = self._states.get(key)
        if to is None:
            to = self._states[key] = _State(*key)
        arc = state.arcs[byte] = (to, ends[:final])
        return arc

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece; a piece that is itself a token is that token."""
        whole = self._ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(self._states) > MAX_STATES:
            self._reset()
        state, ids = self._start, []
        for byte in piece:
            arc = state.arcs.get(byte) or self._arc(state, byte)
            state, out = arc
            if out:
                ids += out
        ids += state.paths[-1][2]
        return ids


class Utf8Stream:
    """Splits a byte stream after whole characters, however the bytes arrive.

    The state is the number of bytes that the last character still lacks; its bytes wait in
    ``held``.  Bytes that cannot be UTF-8 pass through unchanged.
    """

    def __init__(self) -> None:
        self.held = b""

    def feed(self, data: bytes) -> bytes:
        """All characters completed so far that were not yet returned."""
        data = self.held + data
        cut = len(data)
        for back in range(1, min(3, len(data)) + 1):
            lead = data[-back]
            if lead >= 0xC0:  # first byte of a character of 2 to 4 bytes
                size = 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                cut = len(data) - back if size > back else cut
                break
            if lead < 0x80:
                break
        self.held = data[cut:]
        return data[:cut]

    def end(self) -> bytes:
        """What is left when the stream ends."""
        rest, self.held = self.held, b""
        return rest


def decode_stream(ids: np.ndarray, tokens: np.ndarray, step: int = 1 << 16) -> Iterator[bytes]:
    """The text of a stream of ids, in parts that never cut a character in two; ``tokens`` holds the bytes of each id."""
    stream = Utf8Stream()
    for lo in range(0, len(ids), step):
        yield stream.feed(b"".join(tokens[ids[lo:lo + step]].tolist()))
    yield stream.end()


@lru_cache(maxsize=1)
def _encoder(path: str) -> PartEncoder:
    """Encoder of a rank file, kept for the life of a worker process together with the pieces it has encoded."""
    gc.set_threshold(200_000)  # states live long, so looking for garbage after every few of them is wasted
    encode = Transducer(read_ranks(path)).encode
    return PartEncoder(regex.compile(SPLIT_PATTERN).findall, lambda new: (array("i", encode(p.encode())).tobytes() for p in new), PIECES_KEPT)


@lru_cache(maxsize=1)
def _tokens(path: str) -> np.ndarray:
    """Bytes of each token id."""
    ranks = read_ranks(path)
    tokens = np.full(max(ranks.values(), default=-1) + 1, b"", dtype=object)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def _lists(parts: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *[len(p) // 4 for p in parts]]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), dtype="<i4")))


def _decoded(parts: Iterable[np.ndarray], rank_file: str) -> pa.Array:
    tokens = _tokens(rank_file)
    return pa.array([b"".join(decode_stream(ids, tokens)) for ids in parts], pa.binary())


def encode_texts(docs: DataFrame, rank_file: str, text_col: str = "text", decoded: bool = False) -> DataFrame:
    """``docs`` with the column ``ids`` (token ids) in place of the text.

    ``decoded`` adds a column of that name with the bytes that the ids decode to, made in the
    same pass.  ``rank_file`` lies at the same path on every machine.  NULL and empty
    texts have no ids.  Input columns named like the new ones are replaced.
    """
    ship_package(docs.sparkSession)
    names = ["ids", "decoded"] if decoded else ["ids"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(rank_file)
        for part in (part for batch in batches for part in slices(batch, "text")):
            ids = encoder([(text or b"").decode("utf-8", "replace") for text in part.column(0).to_pylist()])
            back = [_decoded((np.frombuffer(i, dtype="<i4") for i in ids), rank_file)] if decoded else []
            yield pa.RecordBatch.from_arrays([_lists(ids), *back, part.column(1)], names=[*names, "rest"])

    rows = packed(docs, text=text_col).withColumn("text", F.col("text").cast("binary"))
    schema = f"ids array<int>, {'decoded binary, ' if decoded else ''}rest {rows.schema['rest'].dataType.simpleString()}"
    return unpacked(rows.mapInArrow(encode, schema), [c for c in docs.columns if c != text_col], {}, {c: F.col(c) for c in names})


def decode_ids(coded: DataFrame, rank_file: str, ids_col: str = "ids", rows_at_once: int = 500) -> DataFrame:
    """``coded`` plus ``decoded``, the bytes of its token ids; NULL ids decode to nothing."""
    ship_package(coded.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(lo, rows_at_once) for batch in batches for lo in range(0, batch.num_rows, rows_at_once)):
            ids = (i.values.to_numpy() if i.is_valid else np.zeros(0, np.int32) for i in part.column(0))
            yield pa.RecordBatch.from_arrays([_decoded(ids, rank_file), *part.columns], names=["decoded", *part.schema.names])

    rows = packed(coded, ids=ids_col)
    back = rows.mapInArrow(decode, StructType([StructField("decoded", BinaryType()), *rows.schema.fields]))
    return unpacked(back, coded.columns, {"ids": ids_col}, {"decoded": F.col("decoded")})


def default_rank_file() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
