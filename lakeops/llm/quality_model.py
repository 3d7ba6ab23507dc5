"""Text quality by a small convolutional network over bytes, written in numpy.

Filters slide over the bytes of a text.  Their activations are averaged in overlapping
chunks that cover the whole text, a hidden layer looks at each chunk, the largest
answer of every hidden unit over all chunks counts, and a logistic unit turns those into one
probability.  A defect anywhere in a long text is thus seen as well as in a short one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.llm.frames import packed, ship_package, unpacked
from lakeops.llm.samples import labelled_texts

WIDTH = 4  # bytes a filter sees
STRIDE = 2
HALF = 64  # filter positions in half a chunk; a chunk starts every half
FILTERS = 24
HIDDEN = 16
SAMPLE_PER_CLASS = 1500  # labelled texts of each class to learn from
STEPS = 900
BATCH = 32
_STEP_BYTES = 1 << 17


def _byte_features() -> np.ndarray:
    """What a filter knows of a byte: its class and its bits."""
    b = np.arange(256)
    text = [chr(i) for i in range(128)]
    tests = [lambda c: c.islower(), lambda c: c.isupper(), lambda c: c.isdigit(), lambda c: c == " ", lambda c: c == "\n",
             lambda c: c in ".,;:", lambda c: c in "!?", lambda c: c in "'\"()-", lambda c: c in "#*$%&|<>", lambda c: c in "aeiou"]
    classes = np.array([[t(text[i]) if i < 128 else False for t in tests] + [0x80 <= i < 0xC0, i >= 0xC0, i == 0] for i in b])
    bits = (b[:, None] >> np.arange(7)) & 1
    return np.hstack([classes, bits]).astype(np.float32)


FEATURES = _byte_features()


@dataclass
class Network:
    """Weights of filters, hidden layer and output."""

    filters: np.ndarray  # WIDTH x byte features x FILTERS
    shift: np.ndarray
    hidden: np.ndarray
    hidden_shift: np.ndarray
    out: np.ndarray
    out_shift: np.ndarray

    @classmethod
    def start(cls, rng: np.random.Generator) -> Network:
        """Random weights."""
        def draw(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)
        return cls(draw(WIDTH, FEATURES.shape[1], FILTERS, scale=0.3), np.zeros(FILTERS, np.float32),
                   draw(FILTERS, HIDDEN, scale=0.4), np.zeros(HIDDEN, np.float32), draw(HIDDEN, scale=0.3), np.zeros(1, np.float32))

    def weights(self) -> list[np.ndarray]:
        """All weight arrays, in a fixed order."""
        return [self.filters, self.shift, self.hidden, self.hidden_shift, self.out, self.out_shift]

    def tables(self) -> np.ndarray:
        """Filter response to each pair of neighbouring bytes, so that a position costs two look-ups."""
        single = FEATURES @ self.filters  # WIDTH x 256 x FILTERS
        return np.stack([(single[k][:, None] + single[k + 1][None, :]).reshape(-1, FILTERS) for k in range(0, WIDTH, 2)])


def _pairs(text: bytes) -> np.ndarray:
    """Neighbouring bytes as one number, at every second byte; zero bytes fill the last chunk's end."""
    size = max(-(-len(text) // (STRIDE * HALF)), 1) * STRIDE * HALF
    padded = np.zeros(size + WIDTH, dtype=np.uint8)
    padded[:len(text)] = np.frombuffer(text, np.uint8)
    return padded[:-1:STRIDE].astype(np.int32) * 256 + padded[1::STRIDE]


def _halves(pairs: np.ndarray, tables: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """Mean filter activation of each half chunk."""
    n = len(pairs) - WIDTH // 2
    sums = []
    for lo in range(0, n, _STEP_BYTES // STRIDE):
        hi = min(lo + _STEP_BYTES // STRIDE, n)
        act = tables[0].take(pairs[lo:hi], axis=0)
        act += tables[1].take(pairs[lo + 1:hi + 1], axis=0)
        act += shift
        np.maximum(act, 0, out=act)
        sums.append(act.reshape(-1, HALF, FILTERS).mean(axis=1))
    return np.concatenate(sums)


def _chunks(halves: np.ndarray) -> np.ndarray:
    """Overlapping chunks of two neighbouring halves; a text of one half is one chunk."""
    return (halves[:-1] + halves[1:]) / 2 if len(halves) > 1 else halves


def score_text(text: bytes, net: Network, tables: np.ndarray) -> float:
    """Probability of label 1."""
    chunks = _chunks(_halves(_pairs(text), tables, net.shift))
    top = np.maximum(chunks @ net.hidden + net.hidden_shift, 0).max(axis=0)
    return float(1 / (1 + np.exp(-np.clip(top @ net.out + net.out_shift[0], -30, 30))))


def _gradients(net: Network, tables: np.ndarray, texts: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the log loss; only the chunks that won a maximum pass any on."""
    grads = [np.zeros_like(w) for w in net.weights()]
    for pairs, y in zip(texts, labels, strict=True):
        chunks = _chunks(_halves(pairs, tables, net.shift))
        answers = np.maximum(chunks @ net.hidden + net.hidden_shift, 0)
        won = answers.argmax(axis=0)
        top = answers[won, np.arange(HIDDEN)]
        error = 1 / (1 + np.exp(-np.clip(top @ net.out + net.out_shift[0], -30, 30))) - y
        grads[4] += error * top
        grads[5] += error
        back = np.where(top > 0, error * net.out, 0)
        grads[3] += back
        grads[2] += chunks[won].T * back
        used, where = np.unique(won, return_inverse=True)
        to_chunk = np.zeros((len(used), FILTERS), dtype=np.float32)
        np.add.at(to_chunk, where, (net.hidden * back).T)
        span = min(2 * HALF, len(pairs) - WIDTH // 2)
        at = (used[:, None] * HALF + np.arange(span)).ravel()
        act = tables[0][pairs[at]] + tables[1][pairs[at + 1]] + net.shift
        to_act = np.where(act > 0, np.repeat(to_chunk / span, span, axis=0), 0)
        grads[1] += to_act.sum(axis=0)
        for k in range(WIDTH):
            byte = pairs[at + k // 2] >> 8 if k % 2 == 0 else pairs[at + k // 2] & 255
            grads[0][k] += FEATURES[byte].T @ to_act
    return [g / len(texts) for g in grads]


def train(texts: list[bytes], labels: list[int], seed: int = 1) -> Network:
    """Fit a network by Adam; without examples of both labels it answers their share."""
    rng = np.random.default_rng(seed)
    net = Network.start(rng)
    y = np.array(labels, dtype=np.float32)
    share = float(y.mean()) if len(y) else 0.5
    if share in (0.0, 1.0) or not len(y):
        net.out[:] = 0
        net.out_shift[0] = np.log((share + 0.01) / (1.01 - share))
        return net
    pairs = [_pairs(t) for t in texts]
    mean, square = ([np.zeros_like(w) for w in net.weights()] for _ in range(2))
    order = np.concatenate([rng.permutation(len(pairs)) for _ in range(-(-STEPS * BATCH // len(pairs)))])
    for step in range(1, STEPS + 1):
        pick = order[(step - 1) * BATCH:step * BATCH]
        rate = 0.005 * (1 + np.cos(np.pi * step / STEPS))
        for w, g, m, v in zip(net.weights(), _gradients(net, net.tables(), [pairs[i] for i in pick], y[pick]), mean, square,
                              strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)
    return net


def _score(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = model.value
        tables = net.tables()
        for batch in batches:
            scores = [score_text(t.as_buffer().to_pybytes() if t.is_valid else b"", net, tables) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(scores, pa.float64()), batch.column(1)], names=["score", "rest"])
    return run


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = SAMPLE_PER_CLASS,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of label 1, in place of the text.

    The network learns from at most ``per_class`` labelled texts of each class and scores every
    whole text.  NULL is scored like an empty text.  A column named ``score`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(train(*labelled_texts(docs, labels, label, per_class, id_col, text_col)))
    names = {"text": text_col}
    rows = packed(docs, **names).select(F.col("text").cast("binary").alias("text"), "rest")
    scored = rows.mapInArrow(_score(model), "score double, rest " + rows.schema["rest"].dataType.simpleString())
    return unpacked(scored, [c for c in docs.columns if c != text_col], {}, {"score": F.col("score")})
