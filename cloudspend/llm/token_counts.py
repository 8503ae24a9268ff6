"""Token counts of whole texts, looked up per pre-token instead of encoded per text.

A byte-level BPE never merges across pre-tokens, so a text's count is the sum of its
pre-tokens' lengths. One Spark aggregation over all texts finds the most frequent
pre-tokens with mergeable sketches of fixed size. Their lengths are broadcast as a small
table that answers most lookups; each worker encodes the rest once and remembers them.
No pre-token is shuffled.

Null texts count as empty and have no tokens. Every input row gives one row, repeated
rows too; input columns other than the id and the text are ignored.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level BPE vocabularies of this family cut a text before merging.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Entries a worker keeps beyond the broadcast ones before it starts afresh.
CACHE_ENTRIES = 1 << 20


class PreTokenLengths(dict):
    """Number of tokens by pre-token: the frequent ones given, others encoded when first met."""

    def __init__(self, tokenizer_json: str, frequent: dict[str, int] | None = None):
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        cut = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True):
            raise ValueError("only byte-level vocabularies that keep the text as it is are supported")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("added tokens with conditions on their surroundings are not supported")
        self.encode = functools.partial(Tokenizer.from_str(tokenizer_json).encode, add_special_tokens=False)
        self.frequent = frequent or {}
        self.update(self.frequent)
        self.find = regex.compile(PRE_TOKEN).findall
        self.added = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")

    def __missing__(self, pre_token: str) -> int:
        length = len(self.encode(pre_token))
        if len(self) >= len(self.frequent) + CACHE_ENTRIES:
            self.clear()
            self.update(self.frequent)
        if len(pre_token) <= 64:
            self[pre_token] = length
        return length

    def count(self, text: str) -> int:
        """Tokens of a whole text; an added token's string in it counts as that token."""
        if not text.isascii() and any(unicodedata.category(c) == "Cn" for c in set(text)):
            return len(self.encode(text))  # newer Unicode versions may class these as letters or digits
        parts = self.added.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.find(part))) for part in parts)


@functools.lru_cache(maxsize=2)
def _lengths(tokenizer_json: str) -> PreTokenLengths:
    """A worker's table, built once and kept between its tasks."""
    return PreTokenLengths(tokenizer_json)


def frequent_pre_tokens(docs: DataFrame, text_col: str = "text", k: int = 10_000, tracked: int = 50_000,
                        groups: int = 64) -> list[str]:
    """About the ``k`` most frequent pre-tokens of all texts.

    Partitions are summarised in ``groups`` sketches of at most ``tracked`` items each,
    which are then combined, so neither a task nor the driver sees more than that.
    """
    parts = docs.select(F.explode(F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(PRE_TOKEN), F.lit(0))).alias("part"),
                        (F.spark_partition_id() % groups).alias("own"))
    sketches = parts.groupBy("own").agg(F.expr(f"approx_top_k_accumulate(part, {tracked})").alias("sketch"))
    # A constant key: no text at all then gives no row instead of a failing sketch.
    combined = sketches.withColumn("all", F.lit("all")).groupBy("all").agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
    top = combined.select(F.expr(f"approx_top_k_estimate(sketch, {k})").alias("top"))
    return [item["item"] for row in top.collect() for item in row["top"] or []]


def count_tokens(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col, n_bytes`` (UTF-8), ``n_tokens``.

    ``tokenizer_json`` is the text of a ``tokenizers`` vocabulary file. Counts equal those
    of that library without begin, end or other added tokens.
    """
    own = PreTokenLengths(tokenizer_json)
    table = docs.sparkSession.sparkContext.broadcast({p: own[p] for p in frequent_pre_tokens(docs, text_col)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _lengths(tokenizer_json)
        if not lengths.frequent:
            lengths.frequent = table.value
            lengths.update(table.value)
        for batch in batches:
            counts = [lengths.count(t.as_py() or "") for t in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                                  names=[id_col, "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs = docs.select(id_col, F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return docs.mapInArrow(run, f"`{id_col}` {docs.dtypes[0][1]}, n_bytes long, n_tokens long")
