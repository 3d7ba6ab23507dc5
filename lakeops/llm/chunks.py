"""Encoding texts part by part, remembering parts already seen.

Byte-level tokenizers split a text before each single space that stands between two other
characters, whatever else they split.  So the ids of a text are those of its chunks
(``" word,"``) in a row, and a chunk needs encoding once per worker process.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WHITE = r"[\s\x0B\x1C-\x1F\x{85}\p{Z}]"  # what Python's \s matches, for Arrow
_UNCLEAR = f"^ | $| {_WHITE}|{_WHITE} "
_CLEAR_SPACE = re.compile(r"(?<=\S) (?=\S)")


class PartEncoder:
    """Encodes texts by their parts: ``split`` lists a text's parts, ``encode`` maps a list of parts to their packed ids.

    About ``memory`` parts are remembered; beyond it those not seen lately are forgotten.
    """

    def __init__(self, split: Callable[[str], list[Hashable]], encode: Callable[[list[Hashable]], Iterable[bytes]], memory: int):
        self._split = split
        self._encode = encode
        self._memory = memory
        self._known: dict[Hashable, bytes] = {}
        self._older: dict[Hashable, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Packed ids of whole texts; all their new parts are encoded in one call."""
        if len(self._known) > self._memory // 2:
            self._known, self._older = {}, self._known
        known, older = self._known, self._older
        split = [self._split(text) for text in texts]
        new = []
        for part in set().union(*split).difference(known):
            ids = older.get(part)
            if ids is None:
                new.append(part)
            else:
                known[part] = ids
        known.update(zip(new, self._encode(new), strict=True))
        return [b"".join(map(known.__getitem__, parts)) for parts in split]


def _chunks(texts: pa.Array) -> pa.Array:
    """Each text cut at its single spaces between other characters, without these spaces."""
    unclear = pc.match_substring_regex(texts, _UNCLEAR)
    if not pc.any(unclear).as_py():
        return pc.split_pattern(texts, " ")
    clear = pc.split_pattern(texts.filter(pc.invert(unclear)), " ")
    others = pa.array([_CLEAR_SPACE.split(text) for text in texts.filter(unclear).to_pylist()], clear.type)
    order = np.argsort(unclear.to_numpy(zero_copy_only=False), kind="stable")
    return pa.concat_arrays([clear, others]).take(pa.array(np.argsort(order)))


class ChunkEncoder:
    """Encodes texts by their chunks, a column of texts at a time.

    ``encode`` maps an array of texts to an array of their packed ids; ``encode_chunks`` does so for
    different chunks that each follow a space, which it has to add.  Chunks are remembered
    with their ids until both take ``memory`` bytes; then only those of the last texts are kept.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.Array], encode_chunks: Callable[[pa.Array], pa.Array], memory: int):
        self._encode = encode
        self._encode_chunks = encode_chunks
        self._memory = memory
        self._known = pa.array([], pa.string())
        self._ids = pa.array([], pa.large_binary())

    def _places(self, chunks: pa.Array) -> np.ndarray:
        """Where each chunk stands among the known ones; new ones are encoded and added."""
        coded = chunks.dictionary_encode()
        found = pc.index_in(coded.dictionary, value_set=self._known)
        if self._known.nbytes + self._ids.nbytes > self._memory:
            kept = found.drop_null()
            self._known, self._ids = self._known.take(kept), self._ids.take(kept)
            found = pc.index_in(coded.dictionary, value_set=self._known)
        is_new = found.is_null()
        new = coded.dictionary.filter(is_new)
        at = found.fill_null(0).to_numpy().astype(np.int64)
        at[is_new.to_numpy(zero_copy_only=False)] = len(self._known) + np.arange(len(new))
        if len(new):
            self._known = pa.concat_arrays([self._known, new])
            self._ids = pa.concat_arrays([self._ids, self._encode_chunks(new)])
        return at[coded.indices.to_numpy()]

    def __call__(self, texts: pa.Array) -> list[bytes]:
        """Packed ids of whole texts; the array holds no NULL."""
        chunks = _chunks(texts)
        bounds = chunks.offsets.to_numpy() - chunks.offsets[0].as_py()
        follows = np.ones(bounds[-1], dtype=bool)
        follows[bounds[:-1]] = False  # the first chunk of a text follows no space
        flat = chunks.flatten()
        at = np.empty(len(flat), dtype=np.int64)
        at[follows] = self._places(flat.filter(pa.array(follows)))
        at[~follows] = len(self._ids) + np.arange(len(texts))
        ids = pa.concat_arrays([self._ids, self._encode(flat.filter(pa.array(~follows)))]).take(pa.array(at))
        ends = np.frombuffer(ids.buffers()[1], dtype=np.int64)[bounds].tolist()
        packed = memoryview(ids.buffers()[2] or b"")
        return [bytes(packed[lo:hi]) for lo, hi in zip(ends[:-1], ends[1:], strict=True)]


def joinable(chunks: pa.Array) -> pa.Array:
    """Whether a chunk that follows a space stays a chunk when another one follows it."""
    return pc.invert(pc.match_substring_regex(chunks, f" |{_WHITE}$|^$"))
