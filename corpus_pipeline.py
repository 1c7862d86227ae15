"""From raw documents to training tokens: filter, deduplicate, decontaminate, encode.

Every stage is a function of (spark, docs, data_dir).  Its result is written as
Parquet under the shared checkpoint folder and read again by the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.bpe import encode_texts
from corvid.llm.decontamination import remove_benchmark_passages
from corvid.llm.jobs import LABELLED_ROWS, RANKS_FILE
from corvid.llm.labelled import fold, labelled_texts
from corvid.llm.passage_dedup import remove_repeated_passages
from corvid.llm.quality import fit_quality, score_quality
from corvid.llm.repeats import staged
from corvid.llm.simhash import keep_one_of_each_group
from corvid.sources.readers import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_lengths(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 3) != 1)
    model = fit_quality(labelled_texts(docs, labels, "quality", LABELLED_ROWS))
    return score_quality(docs, model).where("predicted = 1").select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHashes differ in at most four bits."""
    return keep_one_of_each_group(docs, shingle_words=4, distance=4).select(COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages of 35 or more words that occur again; other text stays as it is."""
    return _with_lengths(remove_repeated_passages(docs, min_words=35, keep_layout=True))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that hold ten consecutive words of a benchmark item."""
    return _with_lengths(remove_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"), window_words=10))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, with the digest of the bytes they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    encoded = encode_texts(docs.select("doc_id", "lang", "source", "text"), ranks, decoded="decoded")
    return encoded.withColumn("text_sha256", F.sha2("decoded", 256)).drop("decoded").withColumnRenamed("ids", "token_ids")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", cut_benchmark_passages),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, from the documents table to token ids."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return docs
