"""Corpus jobs over a folder of ``documents``, ``pages``, ``benchmark`` and ``labels`` tables.

Each function takes (spark, data_dir), applies one operator of this package to the
whole table and returns one row per document, page or piece with digests of its result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorlens.llm import (
    collocations,
    decontaminate,
    exact_stream,
    genetic_packing,
    line_chunks,
    packing,
    pseudonyms,
    quality,
    simhash,
    substrings,
    token_counts,
    whitening,
)
from vectorlens.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


EXACT_COPIES_SQL = r"""
WITH rows AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM rows WINDOW same AS (PARTITION BY content)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text; the smallest doc_id of each stays."""
    found = exact_stream.exact_duplicates(_table(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", F.col("size").alias("group_size"), "kept", F.col("digest").alias("text_sha256")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 3-word SimHash fingerprints at most 2 bits apart."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=3, max_bits=2)
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each document's words inside 13-word passages of benchmark items, and those items."""
    benchmark = _table(spark, data_dir, "benchmark")
    found = decontaminate.find_contamination(_table(spark, data_dir, "documents"), benchmark, window=13, keep=["doc_id"])
    return found.select(
        "doc_id",
        "match.n_words",
        decontaminate.hit_words().alias("n_hit"),
        F.size("match.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("match.items", ","), 256).alias("items_sha256"),
        decontaminate.contaminated(0.05).alias("contaminated"),
        F.col("match.longest").alias("longest_match"),
        F.col("match.longest_item"),
        F.col("match.longest_at"),
    )


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens.

    ``tokenizer`` is a tokenizer file; by default word_bpe_49k.json in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    return packed(_table(spark, data_dir, "documents"), tokenizer)


def packed(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``packed_sequences`` of any table of documents."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, path, end_id=1, capacity=2048)
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.place_pieces(pieces, capacity=2048)


def fewest_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Place of every document in as few training sequences of 4096 tokens as possible; only longer ones are cut.

    ``tokenizer`` is as in ``packed_sequences``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), path, end_id=1, capacity=4096)
    number = (F.col("start") / 4096).cast("int").alias("piece")
    pieces = pieces.select("doc_id", number, "start", "length", F.crc32("ids").alias("ids_crc32"))
    return genetic_packing.pack_pieces(pieces, capacity=4096)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from labels of about three quarters of the ids."""
    docs = _table(spark, data_dir, "documents")
    found = quality.score(docs, quality_model(spark, docs, data_dir), keep=["doc_id"])
    return found.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.Model:
    """Model from the labels whose documents are not held out."""
    return quality.train(docs, _table(spark, data_dir, "labels").where(~_held_out()))


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 13-word passages of smaller documents."""
    found = substrings.remove_repeated(_table(spark, data_dir, "documents"), window=13)
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without blocks of lines that stand in an earlier one."""
    found = line_chunks.remove_repeated_chunks(_table(spark, data_dir, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def token_totals(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Words and unigram tokens of every document.

    ``model`` is a SentencePiece file; by default piece_bpe_32k.model in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), path).withColumnRenamed("id", "doc_id")


def pseudonymous_texts(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document with personal numbers, dates and addresses under pseudonyms.

    ``key`` is secret; by default the session's setting spark.vectorlens.pseudonymKey,
    or without one an example key that protects nothing.
    """
    key = key or spark.conf.get("spark.vectorlens.pseudonymKey", "example key")
    return pseudonyms.pseudonymise(_table(spark, data_dir, "documents").select("doc_id", "text"), key)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 strongest whitened components of every embedding, in steps of 1/64."""
    found, model = whitening.whiten(_table(spark, data_dir, "embeddings"), components=16, scale=64)
    return whitening.components(found, model).withColumnRenamed("id", "vec_id")


def strongest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of every language whose words keep together most."""
    return collocations.collocations(_table(spark, data_dir, "documents"), least=30, top=2000)
