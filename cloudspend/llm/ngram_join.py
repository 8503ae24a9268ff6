"""Similarity join of documents on the Jaccard index of their word n-grams.

1. Documents with equal n-gram sets are one class; one of them, the smallest doc_id,
   stands for all in what follows.
2. MinHash banding: pairs as similar as asked share a band with the chosen recall. Bands
   are shuffled by hash. What shares a band, directly or through others, is one cluster;
   clusters spread by taking the smallest label, so no pair of documents is written.
3. Each cluster's full n-gram sets are compared as bit matrices. Large clusters are cut
   into blocks and every two blocks meet in a task of their own.

N-grams are kept as 64-bit hashes. Words end at ASCII white space and count as they are.
A text with fewer than n words has all its words as its only n-gram; null texts and texts
without words have none and are like no other. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.llm.repeated_windows import WORDS, find_windows
from cloudspend.llm.repeats import blocks, mix
from cloudspend.llm.stored import stored

#: Documents of a cluster that are compared at once.
BLOCK = 512
#: Text whose n-grams are hashed at once; the arrays take many times as much.
HASHED_BYTES = 1 << 18
#: Words of 64 bits in the filter that is sent to every task: at most as many rows, of 16 bytes.
FILTER_WORDS = 1 << 18


def bands_for(threshold: float, recall: float, stray: float = 0.05) -> tuple[int, int]:
    """Fewest hashes as (bands, rows) that find a pair at the threshold with the given recall
    and one of a third of that likeness with at most ``stray`` probability."""
    options = []
    for rows in range(1, 33):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows)))
        if 1 - (1 - (threshold / 3) ** rows) ** bands <= stray:
            options.append((bands * rows, bands, rows))
    return min(options)[1:]


def ngram_sets(texts: list[bytes], n: int) -> list[np.ndarray]:
    """Sorted hashes of each text's different n-grams; about ``HASHED_BYTES`` are hashed at once."""
    sets = []
    for first, last in blocks([len(t) for t in texts], HASHED_BYTES):
        w = find_windows(texts[first:last], n)
        order = np.lexsort((w.key, w.owner))
        owner, key = w.owner[order], mix(w.key[order])
        ends = np.searchsorted(owner, np.arange(last - first + 1))
        sets += [np.unique(key[a:b]) for a, b in zip(ends, ends[1:])]
    for i, found in enumerate(sets):
        if not len(found) and (words := WORDS.findall(texts[i])):
            sets[i] = np.frombuffer(hashlib.blake2b(b" ".join(words), digest_size=8).digest(), np.uint64)
    return sets


def signatures(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """Band hashes, one row per non-empty set."""
    every = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.zeros((bands, len(sets)), np.uint64)
    for i, factor in enumerate(factors):
        hashed = every * factor
        least = np.minimum.reduceat(hashed ^ (hashed >> np.uint64(32)), starts)
        out[i // rows] = mix(out[i // rows] + least + np.uint64(i // rows))
    return out.T


def _signed(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """``doc_id, same`` (digest of the n-gram set) and ``bands`` of documents that have n-grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(pc.binary_length(batch.column(1)).fill_null(0).to_pylist()):
                texts = [t or b"" for t in batch.column(1)[a:b].cast(pa.binary()).to_pylist()]
                found = [(i, s) for i, s in zip(batch.column(0)[a:b].to_pylist(), ngram_sets(texts, n)) if len(s)]
                if found:
                    ids, sets = zip(*found)
                    same = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                    keys = signatures(sets, bands, rows).view(np.int64)
                    yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(same, pa.binary()), pa.array(keys.tolist(), pa.list_(pa.int64()))],
                                          names=["doc_id", "same", "bands"])

    return docs.mapInArrow(run, "doc_id long, same binary, bands array<long>")


def clusters(members: DataFrame) -> DataFrame:
    """``id, label`` from ``key, id``: ids that share a key, directly or through others, get
    the smallest id among them. Repeats until no label changes; both steps combine before
    they shuffle, so a key with very many members is no burden to one task."""
    members = stored(members)
    labels = stored(members.groupBy("id").agg(F.min("id").alias("label")))
    while True:
        least = members.join(labels, "id").groupBy("key").agg(F.min("label").alias("label"))
        after = stored(members.join(least, "key").groupBy("id").agg(F.min("label").alias("label")))
        if after.join(labels, ["id", "label"], "left_anti").isEmpty():
            return after
        labels = after


def likely_among(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The documents that are among ``members`` (``id``), and a few others: a filter of fixed
    size that spares the rest a shuffle. The more members, the more others pass."""
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(64 * FILTER_WORDS))
    bit = lambda c: (place(c) % 64).cast("int")
    word = lambda c: F.shiftright(place(c), 6).alias("word")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit("id"))
    words = members.groupBy(word("id")).agg(F.bit_or(one).alias("bits"))
    return docs.select("*", word("doc_id")).join(F.broadcast(words), "word").where(F.bit_get("bits", bit("doc_id")) == 1).select(docs.columns)


def _compare(table: pa.Table, n: int, threshold: float) -> pa.Table:
    """Links within a block, or between its two parts: per document the number of linked
    documents, and the smallest id that it is connected with here."""
    ids, copies, second = (table.column(c).to_numpy() for c in ("doc_id", "copies", "second"))
    sets = ngram_sets([t.encode() for t in table.column("text").to_pylist()], n)
    sizes = np.array([len(s) for s in sets])
    _, places, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times[places] > 1  # the others are in no intersection
    places = (np.cumsum(times > 1) - 1)[places[common]]
    bits = np.zeros((len(sets), places.max(initial=0) // 64 + 1), np.uint64)
    np.bitwise_or.at(bits, (np.repeat(np.arange(len(sets)), sizes)[common], places // 64), np.uint64(1) << (places % 64).astype(np.uint64))
    left = np.flatnonzero(~second)
    right = np.flatnonzero(second) if second.any() else left
    links, root = np.zeros(len(sets), np.int64), np.arange(len(sets))
    for i in left.tolist():
        others = right[right > i] if right is left else right
        others = others[np.minimum(sizes[others], sizes[i]) >= threshold * np.maximum(sizes[others], sizes[i])]
        both = np.bitwise_count(bits[others] & bits[i]).sum(axis=1, dtype=np.int64)
        linked = others[both >= threshold * (sizes[others] + sizes[i] - both)]
        links[i] += copies[linked].sum()
        links[linked] += copies[i]
        if len(linked):
            joined = np.isin(root, root[np.append(linked, i)])
            root[joined] = root[joined].min()
    least = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(least, root, ids)
    return pa.table({"doc_id": ids, "links": links, "least": least[root]})


def similar_documents(docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row per document: ``doc_id``; ``copy_of``, the smallest id with the same n-gram set;
    ``class_id``, the smallest id that it is linked with, directly or through others; and
    ``n_links``, how many documents have an index of at least ``threshold`` with it."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = stored(_signed(docs, n, *bands_for(threshold, recall)))
    classes = signed.groupBy("same").agg(F.min("doc_id").alias("copy_of"), F.count("*").alias("copies"))
    first = signed.join(classes, signed.doc_id == classes.copy_of, "left_semi")
    banded = first.select(F.posexplode("bands").alias("band", "hash"), F.col("doc_id").alias("id"))
    shared = banded.groupBy("band", "hash").agg(F.count("*").alias("n")).where("n > 1")
    found = clusters(banded.join(shared, ["band", "hash"]).select(F.xxhash64("band", "hash").alias("key"), "id"))

    # Blocks of a cluster by a hash of the id; a pair of blocks is one group, and each
    # document is sent once to every group that its block is part of.
    sizes = found.groupBy("label").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("id"), "parts").cast("int")
    placed = found.join(sizes, "label").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = placed.select(F.col("id").alias("doc_id"), "label", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
                           (F.col("own") > F.col("other")).alias("second"))
    compared = (likely_among(docs, found).join(placed, "doc_id").join(classes.select(F.col("copy_of").alias("doc_id"), "copies"), "doc_id")
                .groupBy("label", "a", "b").applyInArrow(lambda table: _compare(table, n, threshold), "doc_id long, links long, least long"))
    compared = stored(compared)
    links = compared.groupBy("doc_id").agg(F.sum("links").alias("links"))
    edges = compared.where("least < doc_id")
    joined = clusters(edges.select(F.col("least").alias("key"), F.explode(F.array("doc_id", "least")).alias("id")))
    of_class = (classes.join(links, F.col("copy_of") == F.col("doc_id"), "left").drop("doc_id")
                .join(joined, F.col("copy_of") == F.col("id"), "left")
                .select("same", "copy_of", F.coalesce("label", "copy_of").alias("class_id"),
                        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    # Stored, so that the join has a shuffle of its own, which Spark can split where most documents are copies.
    known = signed.select("doc_id", "same").join(stored(of_class), "same").drop("same")
    return docs.select("doc_id").join(known, "doc_id", "left").select(
        "doc_id", F.coalesce("copy_of", "doc_id").alias("copy_of"), F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def keep_one_of_each(docs: DataFrame, n: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents without those that have a smaller id in their class; all columns stay."""
    classes = similar_documents(docs, n, threshold).where("class_id < doc_id")
    return docs.join(classes.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
