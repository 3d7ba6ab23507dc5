"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A text beyond this many characters is scored like any other, but not learned from.
LONGEST = 50_000


def is_held_out(id_col: str) -> Column:
    """Whether a document is kept apart for testing: a fifth of all, by a checksum of the id."""
    return F.crc32(F.col(f"`{id_col}`").cast("string").cast("binary")) % 5 == 0


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int, id_col: str = "doc_id",
                   text_col: str = "text") -> tuple[list[bytes], list[int]]:
    """At most ``per_class`` texts of label 0 and of label 1, with the labels; never held-out ones.

    The choice follows a hash of the id, so it does not depend on the order of rows.
    """
    usable = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label}`").cast("int").alias("y"))
    usable = usable.filter(F.col("y").isin(0, 1) & F.col("id").isNotNull() & ~is_held_out("id")).withColumn("at", F.xxhash64("id"))
    chosen = [usable.filter(F.col("y") == y).orderBy("at").limit(per_class) for y in (0, 1)]
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    texts = texts.filter(F.length("text") <= LONGEST)
    rows = texts.join(F.broadcast(chosen[0].union(chosen[1])), "id").select("at", "y", F.col("text").cast("binary").alias("text"))
    found = sorted((r.at, bytes(r.text), r.y) for r in rows.toLocalIterator())
    return [t for _, t, _ in found], [y for _, _, y in found]
