"""The corpus operators over saved tables, with the settings used in production.

Each function takes (spark, data_dir), where data_dir holds the Parquet tables
documents, labels, pages and embeddings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexpulse.llm import (
    licenses,
    long_repeats,
    mixing,
    packing,
    passages,
    quality_classifier,
    quality_rules,
    simhash,
    url_filter,
    vector_search,
)

SHINGLE, MAX_BITS = 4, 4
MIX_WEIGHTS, MIX_SHARE, MAX_EPOCHS = [3, 1, 2], 1.5, 2
END_OF_DOCUMENT = 2
NEIGHBOURS = 5

#: Which pages may be used: (verdict, host, path prefix).
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> F.Column:
    """Documents whose labels are kept for judging the classifier: about a third, by a hash of doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def packing_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id of its group of near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), SHINGLE, MAX_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by its URL's rules or those of its aliases."""
    pages = read_table(spark, data_dir, "pages")
    return url_filter.judge_urls(pages, url_filter.page_links(pages), URL_RULES)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's chance of good quality, and whether its label was held out of learning."""
    scored = quality_classifier.classify_documents(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each document's text and whether it is kept: not too short or repetitive, and probably good."""
    judged = quality_rules.judge_documents(read_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("good_probability") >= 0.5)).alias("kept"),
                         "good_probability")


def mix_of_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of half as many words again as the corpus takes of each document."""
    mix = mixing.mix_sizes(read_table(spark, data_dir, "documents"), MIX_WEIGHTS, MIX_SHARE, MAX_EPOCHS)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best matches of every fiftieth vector among all others, by inner product in steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").where(
        "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return vector_search.top_matches(vectors, F.col("vec_id") % 50 == 0, NEIGHBOURS)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its tokens."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), packing_tokenizer(), END_OF_DOCUMENT)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that occur earlier in the corpus, by their place in the original text."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that documents state."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def long_repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is left when strings of 100 bytes that occur earlier in the corpus go."""
    found = long_repeats.remove_long_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
