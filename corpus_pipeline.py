"""A document corpus from raw texts to token ids, in five stages.

Each stage takes (spark, docs, data folder) and returns the documents for the next one.
``run`` stores every stage's result, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.llm.bpe import default_rank_file, encode_texts
from lakeops.llm.frames import stored
from lakeops.llm.leaks import drop_leaks
from lakeops.llm.quality_rules import judge_quality
from lakeops.llm.repeats import cut_repeats
from lakeops.llm.simhash import one_per_group
from lakeops.sources.tables import read_input


def keep_prose(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return judge_quality(docs, lang_col="lang").filter("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: four-word shingles, at most four differing bits."""
    return one_per_group(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the 50-word passages an earlier one has; those with nothing left go."""
    cut = cut_repeats(docs, size=50).filter("n_removed = 0 OR n_removed < n_words")
    changed = F.when(F.col("n_removed") > 0, F.length("text").cast("bigint"))
    return cut.withColumn("n_chars", F.coalesce(changed, "n_chars")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, read_input(spark, data_dir, "benchmark"))


def to_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in place of the text."""
    return encode_texts(docs, default_rank_file()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality rules", keep_prose),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over the ``documents`` of a data folder."""
    docs = read_input(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
