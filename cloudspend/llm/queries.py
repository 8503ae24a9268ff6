"""The operators of this package applied to whole tables with production parameters.

Each function takes a session and the folder that holds the tables as Parquet.
Vocabulary files lie in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudspend.llm import (
    alignment, fingerprints, mixing, nearest, ngram_join, packing, phrases, quality, repeated_bytes, repeated_windows,
    sentencepiece_codec, token_counts,
)
from cloudspend.llm import personal_data as pii

#: Texts with more tokens than this exceed the context window they are meant for.
CONTEXT_TOKENS = 1024
#: Documents with a lower probability of being good are rejected.
GOOD_SCORE = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    return sentencepiece_codec.round_trip_digests(_table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds the context window."""
    docs = _table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    counts = token_counts.count_tokens(docs, vocabulary("byte_bpe_50k.json").decode())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def documents_without_repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word counts before and after removing 13-word windows of earlier documents."""
    return repeated_windows.remove_repeated_windows(_table(spark, folder, "documents")).drop("kept")


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size before and after removing 200-byte strings that occur elsewhere too."""
    return repeated_bytes.remove_repeated_bytes(_table(spark, folder, "documents")).drop("kept")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, compared with those of an edited copy and of the next document."""
    return fingerprints.compare_with_edits(_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies and number of links, on five-word n-grams."""
    return ngram_join.similar_documents(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from the labels of documents that aren't held out."""
    docs = _table(spark, folder, "documents")
    scores = quality.score_texts(docs, quality.fit_on_labels(docs, _table(spark, folder, "labels")))
    return scores.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts by kind and the places of all of it."""
    return pii.summary(pii.find_personal_data(_table(spark, folder, "documents")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents chosen for each epoch so that domains, languages and sources are balanced."""
    chosen = mixing.mix_table(_table(spark, folder, "documents"), share=1.0, max_epochs=4)
    return chosen.select("doc_id", "lang", "source", mixing.token_estimate(F.col("text")).alias("n_tokens"), F.col("_epoch").alias("epoch"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings found for each whose id is divisible by 20."""
    vectors = _table(spark, folder, "embeddings")
    return nearest.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2,048 tokens."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json").decode())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def aligned_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's links between the tokens of two vocabularies, weighed by the whole corpus."""
    return alignment.align_vocabularies(_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json").decode(),
                                        vocabulary("piece_bpe_32k.model"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 phrases whose words occur together most above chance."""
    return phrases.collocations(_table(spark, folder, "documents"))
