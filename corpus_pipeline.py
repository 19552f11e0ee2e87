"""Prepare a corpus for training: drop bad texts, duplicates and repeats, mix sources and pack sequences.

Each stage takes (spark, docs, data_dir) and returns what it keeps of docs; the
next stage reads that from Parquet.  data_dir holds the tables documents and
labels.

In every stage a null text counts as an empty one, an empty table gives an empty
result, and columns other than doc_id, text, source and n_chars pass through,
whatever their names.  Rows without a doc_id are judged and packed like others,
but are never removed as duplicates, and their passages stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hexpulse.llm import mixing, packing, passages, quality_classifier, queries, simhash
from hexpulse.sources.tables import run_dir


def drop_bad_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts; repeated rows are judged alike."""
    labels = queries.read_table(spark, data_dir, "labels")
    return quality_classifier.keep_good_documents(docs, labels, ~queries.held_out())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and one of each repeated row with a doc_id."""
    return simhash.keep_one_of_each_group(docs, queries.SHINGLE, queries.MAX_BITS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has; the first place of a passage stays."""
    return passages.remove_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as its source's share of the mix asks; documents without words count nothing."""
    return mixing.mixed_documents(docs, queries.MIX_WEIGHTS, queries.MIX_SHARE, queries.MAX_EPOCHS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences for training."""
    return packing.pack_documents(docs, queries.packing_tokenizer(), queries.END_OF_DOCUMENT)


STAGES = [
    ("quality classifier", drop_bad_texts),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of all documents; each stage's result is saved in the shared folder."""
    docs = queries.read_table(spark, data_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
