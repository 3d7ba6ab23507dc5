"""The text operators applied to the tables of a data folder, one function per result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.llm.bpe import default_rank_file, encode_texts
from lakeops.llm.infill import fill_in_middle, restore_texts
from lakeops.llm.leaks import find_leaks
from lakeops.llm.nearest import top_matches
from lakeops.llm.quality_model import score_quality
from lakeops.llm.quality_rules import judge_quality
from lakeops.llm.repeats import cut_repeats
from lakeops.llm.samples import is_held_out
from lakeops.llm.simhash import near_copy_groups
from lakeops.llm.token_store import default_tokenizer_file, locate, read_ids, shard_starts, write_store
from lakeops.llm.toxicity import score_toxicity
from lakeops.llm.urls import judge_urls
from lakeops.llm.whitening import whiten
from lakeops.session import new_work_dir
from lakeops.sources.tables import read_input

WORD_GAPS = r"[\x20\x09-\x0D]+"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many an earlier document already has in 50-word windows, and what is left."""
    cut = cut_repeats(read_input(spark, data_dir, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), WORD_GAPS, " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint and the smallest id among its near copies."""
    return near_copy_groups(read_input(spark, data_dir, "documents").select("doc_id", "text"))


URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: the host and path of its address, the rule that fits it and the verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_input(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: word, symbol and repetition counts, and whether the quality rules keep it."""
    judged = judge_quality(read_input(spark, data_dir, "documents").select("doc_id", "text", "lang"), lang_col="lang")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         "character_divergence", "word_divergence")


def bpe_round_trip(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Per document: number and digest of its token ids, and the digest of what they decode to."""
    path = rank_file or default_rank_file()
    coded = encode_texts(read_input(spark, data_dir, "documents").select("doc_id", "text"), path, decoded=True)
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def stored_token_ids(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents into a token store; per document, its place by the index and the checksum of its ids."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    path = new_work_dir(spark, "token-store")
    write_store(docs, path, tokenizer_file or default_tokenizer_file())
    places = locate(docs.select("doc_id"), path).join(shard_starts(spark, path), ["shard", "page"])
    sums = read_ids(spark, path).select("shard", "page", "start", F.crc32("ids").alias("ids_crc32"))
    return places.join(sums, ["shard", "page", "start"]).select(
        F.col("key").alias("doc_id"), (F.col("before") + F.col("start")).alias("start"), F.col("n").alias("n_tokens"), "ids_crc32")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited, with the item and how much of it."""
    return find_leaks(read_input(spark, data_dir, "documents").select("doc_id", "text"), read_input(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the probability that it is of good quality, by a network trained on labelled texts."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text", is_held_out("doc_id").alias("held_out"))
    scored = score_quality(docs, read_input(spark, data_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the probability that it is toxic, by a classifier trained on weak labels."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text", is_held_out("doc_id").alias("held_out"))
    scored = score_toxicity(docs, read_input(spark, data_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector and component: its value without correlation and with unit variance, and the component's share.

    Entries may all be moved by the same number without changing any of these results.
    """
    white = whiten(read_input(spark, data_dir, "embeddings").select("vec_id", "embedding"), components=16, scale=64)
    rows = white.select("vec_id", "n", F.col("deviation").try_cast("bigint").alias("deviation"), "identity_error",
                        F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "at"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "at.whitened", "at.explained", "identity_error")


def closest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fiftieth vector: the five others with the highest inner product."""
    vectors = read_input(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return top_matches(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5, scale=256)


def infill_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the form and digest of its fill-in-the-middle text, and the digest of the text restored from it."""
    made = fill_in_middle(read_input(spark, data_dir, "documents").select("doc_id", "text"), seed=7, share=100, suffix_first=50)
    back = restore_texts(made.withColumn("output_sha256", F.sha2("text", 256)))
    return back.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256",
                       F.sha2("text", 256).alias("restored_sha256"))
