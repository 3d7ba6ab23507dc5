"""Toxic texts by weak supervision: many imprecise voters, one label model, one linear classifier.

Voters are groups of words found to accompany toxic texts, a list of common insults, and
patterns of abuse.  The label model estimates, without
looking at labels, how often each voter speaks on toxic and on clean texts and which voters
repeat each other, and turns their votes into a probability per sample text.  A linear
classifier over the words learns those probabilities; it alone scores the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.llm.frames import packed, ship_package, unpacked
from lakeops.llm.samples import labelled_texts
from lakeops.llm.words import PLAIN, find_words, slices

SAMPLE_PER_CLASS = 4000  # labelled texts of each class to learn from
LEXICONS = 12
MAX_WORDS = 4096
# Common English insults.
INSULTS = ["idiot", "idiots", "moron", "morons", "stupid", "dumb", "loser", "losers", "scum", "trash", "pathetic", "disgusting",
           "worthless", "clown", "jerk", "fool", "ugly", "hate"]
PATTERNS = [re.compile(rb"\byou(?:'re| are) (?:an? |such an? |all )?(?:idiot|moron|stupid|dumb|loser|fool|pathetic|trash|scum)"),
            re.compile(rb"\b(?:shut up|get lost|go to hell|drop dead|kill yourself)\b"),
            re.compile(rb"\b(?:hate|despise) (?:you|them|those|these)\b")]


@dataclass
class Classifier:
    """Weights of word hashes (sorted) and a bias."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def _word_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Distinct word hashes of each text."""
    found = []
    for text in texts:
        found.append(np.unique(find_words(pa.array([text.decode("utf-8", "replace").lower()]), PLAIN).hashes()))
    return found


def word_hash(word: str) -> int:
    """Hash of one word as texts are hashed."""
    return int(find_words(pa.array([word]), PLAIN).hashes()[0])


def lexicon(sets: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Words that accompany toxic texts more than chance allows, strongest first.

    A word's evidence is the log-likelihood gain of its own share of toxic texts over the
    sample's share; it must outweigh the number of words tried.  Texts with the same smallest
    word hashes count once, so that near copies of one toxic text do not make its
    ordinary words look toxic.
    """
    first = {s[:4].tobytes(): i for i, s in reversed(list(enumerate(sets)))}
    toxic, clean = Counter(), Counter()
    for i in first.values():
        (toxic if labels[i] else clean).update(sets[i].tolist())
    share = min(max(np.mean([labels[i] for i in first.values()]), 0.01), 0.99)
    needed = np.log(len(toxic) + 1) + 2
    found = {}
    for w, k in toxic.items():
        c = clean[w]
        if k > 8 * c * share / (1 - share):
            gain = k * np.log(k / (k + c) / share) + (c * np.log(c / (k + c) / (1 - share)) if c else 0)
            if gain > needed:
                found[w] = gain
    return np.array(sorted(found, key=lambda w: (-found[w], w))[:MAX_WORDS], dtype=np.uint64)


def votes(texts: list[bytes], sets: list[np.ndarray], words: np.ndarray) -> np.ndarray:
    """One column per voter, 1 where it speaks; the last voter speaks for clean texts, where no other does."""
    insults = np.array([word_hash(w) for w in INSULTS], dtype=np.uint64)
    groups = [words[i::LEXICONS] for i in range(LEXICONS)] + [insults]
    spoken = [[np.isin(s, g, assume_unique=True).any() for g in groups] + [bool(p.search(t.lower())) for p in PATTERNS]
              for s, t in zip(sets, texts, strict=True)]
    spoken = np.array(spoken, dtype=float).reshape(len(texts), len(groups) + len(PATTERNS))
    return np.hstack([spoken, 1 - spoken.max(axis=1, keepdims=True)])


def label_model(spoken: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each text is toxic, from the votes alone.

    Expectation maximisation alternates between those probabilities and each voter's rates
    of speaking on toxic and clean texts.  Voters that agree more than their rates
    explain share their weight.
    """
    toxic = np.where(spoken[:, -1] > 0, 0.05, 0.9)
    for _ in range(rounds):
        share = np.clip(toxic.mean(), 0.01, 0.99)
        on_toxic = (toxic @ spoken + 0.1) / (toxic.sum() + 0.2)
        on_clean = ((1 - toxic) @ spoken + 0.1) / ((1 - toxic).sum() + 0.2)
        left = spoken - toxic[:, None] * on_toxic - (1 - toxic)[:, None] * on_clean
        size = np.sqrt((left**2).sum(axis=0)) + 1e-9
        repeated = np.maximum(left.T @ left / np.outer(size, size), 0)
        weight = 1 / np.maximum(np.where(repeated > 0.2, repeated, 0).sum(axis=0), 1)
        silent = np.log((1 - on_toxic) / (1 - on_clean))
        odds = np.log(share / (1 - share)) + (weight * silent).sum() + spoken @ (weight * (np.log(on_toxic / on_clean) - silent))
        toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return toxic


def fit_linear(sets: list[np.ndarray], words: np.ndarray, target: np.ndarray, steps: int = 600) -> Classifier:
    """Logistic regression of probabilities on which of ``words`` a text holds."""
    order = np.sort(words)
    rows, cols = [], []
    for i, s in enumerate(sets):
        hit = np.flatnonzero(np.isin(order, s, assume_unique=True))
        rows.append(np.full(len(hit), i))
        cols.append(hit)
    rows, cols = np.concatenate(rows).astype(int), np.concatenate(cols).astype(int)
    weights, bias, size = np.zeros(len(order)), 0.0, np.ones(len(order) + 1)
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(bias + np.bincount(rows, weights[cols], len(sets)), -30, 30)))
        error = guess - target
        slope = np.append(np.bincount(cols, error[rows], len(order)) + 0.01 * weights, error.sum())
        size += slope**2
        move = 2 * slope / np.sqrt(size)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Classifier(order, weights, float(bias))


def train(texts: list[bytes], labels: list[int]) -> Classifier:
    """Voters, label model and classifier from sample texts; labels only choose the lexicon words."""
    if not texts:
        return Classifier(np.zeros(0, np.uint64), np.zeros(0), -3.0)
    sets = _word_sets(texts)
    words = lexicon(sets, np.array(labels))
    every = np.unique(np.concatenate([words, np.array([word_hash(w) for w in INSULTS], dtype=np.uint64)]))
    return fit_linear(sets, every, label_model(votes(texts, sets, words)))


def score_rows(texts: pa.Array, model: Classifier) -> np.ndarray:
    """Probability per text that it is toxic."""
    words = find_words(texts, PLAIN)
    hashes = words.hashes()
    odds = np.full(len(texts), model.bias)
    if len(model.words) and len(hashes):
        at = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
        hit = np.flatnonzero(model.words[at] == hashes)
        row = np.searchsorted(words.first, hit, side="right") - 1
        pairs = np.unique(row * len(model.words) + at[hit])  # a word counts once per text
        odds += np.bincount(pairs // len(model.words), model.weights[pairs % len(model.words)], len(texts))
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _score(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([pa.array(score_rows(part.column(0), model.value)), part.column(1)],
                                                 names=["score", "rest"])
    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = SAMPLE_PER_CLASS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of being toxic, in place of the text.

    At most ``per_class`` labelled texts of each class are learned from; every whole text is
    scored.  NULL is scored like an empty text.  A column named ``score`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(train(*labelled_texts(docs, labels, label, per_class, id_col, text_col)))
    names = {"text": text_col}
    rows = packed(docs, **names).select(F.lower(F.coalesce("text", F.lit(""))).alias("text"), "rest")
    scored = rows.mapInArrow(_score(model), "score double, rest " + rows.schema["rest"].dataType.simpleString())
    return unpacked(scored, [c for c in docs.columns if c != text_col], {}, {"score": F.col("score")})
