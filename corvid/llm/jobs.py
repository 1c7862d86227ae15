"""Jobs of (spark, data_dir) that apply the corpus operators to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.bpe import encode_texts
from corvid.llm.decontamination import remove_benchmark_passages
from corvid.llm.embedding_dedup import near_duplicate_vectors
from corvid.llm.fill_middle import fill_in_middle, output_sha256, restored_sha256
from corvid.llm.html_text import extract_text
from corvid.llm.labelled import even_labels, fold, labelled_texts
from corvid.llm.language_tags import fit_languages, tag_languages
from corvid.llm.packing import pack_sequences
from corvid.llm.passage_dedup import remove_repeated_passages
from corvid.llm.quality import fit_quality, score_quality
from corvid.llm.simhash import near_duplicate_groups
from corvid.llm.suffix_dedup import remove_repeated_strings
from corvid.llm.toxicity import fit_toxicity, score_toxicity
from corvid.llm.whitening import whitened_components
from corvid.sources.readers import read_table

#: Labelled texts that a classifier and the language tagger are fitted on, at most.
LABELLED_ROWS, LANGUAGE_ROWS = 8_000, 400
RANKS_FILE = "byte_bpe_50k.tiktoken"


def _digest(column: str):
    return F.sha2(F.col(column).cast("binary"), 256)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those in passages of 35 or more words found elsewhere, and the rest's digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", _digest("text").alias("kept_sha256"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, those in strings of 200 or more bytes found elsewhere, and the rest's digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = remove_repeated_strings(docs)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", _digest("text").alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its SimHash in hexadecimal and the smallest document id among its near duplicates."""
    found = near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=4, distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those in passages of ten words of a benchmark, and the benchmark items found."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = remove_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"), window_words=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per web page: its visible text in reading layout."""
    return extract_text(read_table(spark, data_dir, "pages"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how good its text is, learned from the labelled documents outside the held-out third."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = fold("doc_id", 3) == 1
    model = fit_quality(labelled_texts(docs, labels.where(~held_out), "quality", LABELLED_ROWS))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how toxic its text is, learned from the labelled documents outside the held-out fifth."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = fold("doc_id", 5) == 0
    model = fit_toxicity(labelled_texts(docs, labels.where(~held_out), "toxic", LABELLED_ROWS))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: the number and digest of its token ids, and the digest of the bytes they decode to."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    encoded = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks, decoded="decoded")
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: its number of near duplicates by cosine, and the smallest id among those reachable from it."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), least=0.95)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its language, learned from the documents outside the held-out fifth."""
    docs, held_out = read_table(spark, data_dir, "documents"), fold("doc_id", 5) == 0
    known = even_labels(docs.where(~held_out), "lang", LANGUAGE_ROWS)
    model = fit_languages(labelled_texts(docs, known, "lang", LANGUAGE_ROWS))
    tagged = tag_languages(docs.select("doc_id", "text"), model)
    return tagged.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per piece of a document: its place in the training sequences of 1024 tokens, and a checksum of its token ids."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    encoded = encode_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return pack_sequences(encoded, end_id=0, capacity=1024).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector and component: the vector's value there, scaled to unit variance over all vectors."""
    found = whitened_components(read_table(spark, data_dir, "embeddings"), components=32)
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how it was rearranged for fill-in-the-middle training, and digests of the result and its inverse."""
    filled = fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return filled.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        output_sha256(F.col("output")).alias("output_sha256"),
        restored_sha256(F.col("output"), F.col("form")).alias("restored_sha256"),
    )
