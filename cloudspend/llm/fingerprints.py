"""Document fingerprints by winnowing.

Every ``gram`` consecutive characters have a hash. Of every ``window`` neighbouring hashes
the smallest is kept, the rightmost one if several are equal, with its position. So any
passage of ``gram + window - 1`` characters that two texts share leaves a common hash in
both fingerprints, wherever it stands.

Null texts count as empty. An empty text has an empty fingerprint; one shorter than
``gram`` has the hash of the whole text. Equal texts have equal fingerprints.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudspend.llm.repeats import groups_for, mix, sliding_min

GRAM, WINDOW = 12, 32
#: Text of one range of ids. Tasks read it as a stream; the plan holds one id for each range.
RANGE_BYTES = 64 << 20


def winnow(text: str, gram: int = GRAM, window: int = WINDOW, section: int = 1 << 19) -> np.ndarray:
    """Kept hashes in the high halves, their positions in the low ones, by position.

    Long texts are worked through in sections of so many windows.
    """
    if len(text) < gram:
        return np.array([zlib.crc32(text.encode()) << 32] if text else [], np.uint64)
    window = min(window, len(text) - gram + 1)
    length = gram + window - 1
    least = np.concatenate([_least_hashes(text[at:at + section + length - 1], at, gram, window)
                            for at in range(0, len(text) - length + 1, section)])
    least = least[np.append(True, least[1:] != least[:-1])]
    low = np.uint64(0xFFFFFFFF)
    return (least & ~low) | (low - (least & low))


def _least_hashes(text: str, at: int, gram: int, window: int) -> np.ndarray:
    """The smallest hash of each window, once for neighbouring windows that share it; low halves
    count positions down. ``at`` is the place of ``text`` in the whole text."""
    x, done = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1), 1
    while done < gram:
        step = min(done, gram - done)
        x = x[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * done) + (x[step:] ^ (x[step:] >> np.uint64(29)))
        done += step
    low = np.uint64(0xFFFFFFFF)
    # Positions count down, so the least of equal hashes is the rightmost.
    x = (mix(x) & ~low) | (low - np.arange(at, at + len(x), dtype=np.uint64))
    least = sliding_min(x, window)
    return least[np.append(True, least[1:] != least[:-1])]


def to_string(marks: np.ndarray) -> str:
    """16 hexadecimal digits for each kept hash: the hash, then its position."""
    return marks.astype(">u8").tobytes().hex()


def from_string(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u8").astype(np.uint64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the hashes of either fingerprint that both have; 1 for two empty ones."""
    a, b = np.unique(a >> np.uint64(32)), np.unique(b >> np.uint64(32))
    if not len(a) and not len(b):
        return 1.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def fingerprint_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", gram: int = GRAM,
                      window: int = WINDOW) -> DataFrame:
    """One row per document: ``id_col`` and its ``fingerprint``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [to_string(winnow(t.as_py() or "", gram, window)) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(marks, pa.string())], names=[id_col, "fingerprint"])

    docs = docs.select(id_col, F.col(text_col).cast("string"))
    return docs.mapInArrow(run, f"`{id_col}` {docs.dtypes[0][1]}, fingerprint string")


def _longs(values: list[int]) -> Column:
    return (F.lit(values) if values else F.array()).cast("array<bigint>")


def _range_of(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted bounds are smaller than the value, by halving."""
    known = _longs(bounds)
    steps = F.lit([1 << k for k in reversed(range(max(1, len(bounds).bit_length())))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(known, at + step - 1) < value, at + step).otherwise(at))


def in_descending_ranges(docs: DataFrame, group_bytes: int = RANGE_BYTES) -> DataFrame:
    """``part, follows, doc_id, text`` with whole ranges of ids in each partition, largest
    id first. The document that comes next after a range stands at its end, marked
    ``follows``; after the smallest id of all comes the largest."""
    n = groups_for(docs, "text", group_bytes)
    shares = [i / n for i in range(1, n)] or [0.5]
    row = docs.agg(F.max("doc_id"), F.percentile_approx("doc_id", shares, 20 * n)).first()
    bounds = sorted({*(row[1] or [])} - {row[0]})
    own = _range_of(F.col("doc_id"), bounds)
    docs = docs.withColumn("own", own)
    is_bound = F.get(_longs(bounds), F.col("own")) == F.col("doc_id")
    places = F.array(F.struct(F.col("own").alias("part"), F.lit(False).alias("follows")),
                     F.when(is_bound, F.struct((F.col("own") + 1).alias("part"), F.lit(True).alias("follows"))),
                     F.when(F.col("doc_id") == row[0], F.struct(F.lit(0).alias("part"), F.lit(True).alias("follows"))))
    placed = docs.select(F.explode(F.array_compact(places)).alias("place"), "doc_id", "text").select("place.*", "doc_id", "text")
    return placed.repartition(n, "part").sortWithinPartitions("part", "follows", F.desc("doc_id"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How fingerprints tell an edited text from an unrelated one, for every document.

    The edited text has the last third of the characters replaced by the first ones of the
    next document, in descending order of doc_id. Returns ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``: the likeness of the
    document's fingerprint to the edited text's and to the next document's.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous = None
        for batch in batches:
            rows = []
            for part, follows, doc_id, value in zip(*batch.columns):
                text = value.as_py() or ""
                marks = winnow(text)
                if previous and previous[0] == part:
                    _, other_id, other, own = previous
                    third = len(other) // 3
                    edited = other[:len(other) - third] + text[:third]
                    edited_marks = winnow(edited)
                    rows.append((other_id, len(other), hashlib.sha256(edited.encode()).hexdigest(), to_string(own),
                                 to_string(edited_marks), likeness(own, edited_marks), likeness(own, marks)))
                previous = None if follows.as_py() else (part, doc_id.as_py(), text, marks)
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds.values())], names=[*kinds])

    kinds = {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(),
             "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64()}
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return in_descending_ranges(docs).mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                                 "edited_fingerprint string, near_edited double, near_next double")
