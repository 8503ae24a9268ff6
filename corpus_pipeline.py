"""Turn raw documents into balanced, clean token sequences for training.

Each stage takes a session, the documents that the stage before it kept, and the folder of
tables. ``run`` writes every stage's result as Parquet to the shared checkpoint folder and
reads it again, so a lost executor costs no more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cloudspend.llm import mixing, ngram_join, personal_data, quality, queries, sentencepiece_codec
from cloudspend.llm.stored import stored


def reject_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.keep_good(docs, quality.fit_on_labels(docs, labels), queries.GOOD_SCORE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word n-grams."""
    return ngram_join.keep_one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.without_personal_data(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose nine tenths of the tokens, leaving out documents of sources above their target. No
    document is taken twice, so a source that dominates gives up a tenth of all tokens at most."""
    return mixing.mix_table(docs, share=0.9, max_epochs=1).drop("_epoch")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return sentencepiece_codec.encode_texts(docs, queries.vocabulary("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", reject_poor),
    ("n-gram Jaccard join", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mixing", balance_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns ``doc_id, token_ids``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
