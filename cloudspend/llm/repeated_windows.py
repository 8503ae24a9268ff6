"""Removal of word windows that an earlier document holds, by super-k-mers.

A word is removed if a window of ``width`` consecutive words that covers it also starts
in a document with a smaller doc_id. Every window has a minimiser, the smallest hash
among its word triples. Neighbouring windows mostly share it, so they travel as one
packed string to the minimiser's bucket. Equal windows always meet there; sorting brings
them together, and their bytes are compared, so hashes never decide.

Windows that a batch of documents holds several times are settled where they are read.
Only the earliest copy travels, so a passage that is in a third of all documents sends
one string per batch to its bucket.

Null and empty texts have no words. Rows that repeat a document with its id get its
result; documents without an id keep all words and are no one's earlier copy. Other columns
are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.llm.repeats import BLOCK_BYTES, blocks, covered_runs, groups_for, mix, sliding_min, union_of, with_runs

WORDS, GAP = re.compile(rb"[^\x20\x09-\x0D]+"), re.compile(rb"[\x20\x09-\x0D]")
#: Words whose joint hash can be a window's minimiser; single words and pairs are too common.
TRIPLE = 3
#: An odd factor for polynomial hashes modulo 2**64, and its first powers.
FACTOR = 0x9E3779B97F4A7C15
POWERS = np.multiply.accumulate(np.array([1] + [FACTOR] * 1023, np.uint64))
#: Text whose windows are found at once; this takes 40 times as much.
FOUND_BYTES = 1 << 20
#: Ranges of minimisers into which a bucket is cut, so that few of its windows exist at once.
SHARES = 16


@dataclass
class Windows:
    """All windows of several texts whose words are joined by single spaces."""

    text: bytes
    begin: np.ndarray  # of each window, in text
    end: np.ndarray
    owner: np.ndarray  # index of the window's text
    word: np.ndarray  # index of its first word within that text
    key: np.ndarray  # hash of its words
    minimiser: np.ndarray


def sections(text: bytes, width: int, size: int = FOUND_BYTES) -> Iterator[tuple[int, bytes]]:
    """A text in parts of about ``size`` bytes, each with the number of words before it. Parts
    overlap, so that each window lies in exactly one."""
    begin, before, reach = 0, 0, size
    while len(text) - begin > reach and (gap := GAP.search(text, begin + reach)):
        part = text[begin:gap.start()]
        words = [w.start() for w in WORDS.finditer(part)]
        if len(words) < width:  # very long words
            reach *= 2
            continue
        yield before, part
        before += len(words) - width + 1
        begin += words[1 - width] if width > 1 else len(part)
        reach = size
    yield before, text[begin:]


def find_windows(texts: list[bytes], width: int) -> Windows:
    """Windows of all texts, found block by block."""
    parts, length = [], 0
    for a, b in blocks([len(t) for t in texts], FOUND_BYTES):
        w = _windows_of_block(texts[a:b], width)
        w.begin, w.end, w.owner = w.begin + length, w.end + length, w.owner + a
        length += len(w.text)
        parts.append(w)
    if len(parts) == 1:
        return parts[0]
    fields = zip(*([w.begin, w.end, w.owner, w.word, w.key, w.minimiser] for w in parts))
    return Windows(b"".join([w.text for w in parts]), *map(np.concatenate, fields))


def _windows_of_block(texts: list[bytes], width: int) -> Windows:
    buffer = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    gap = (buffer == 32) | ((buffer >= 9) & (buffer <= 13))
    # Keep the words and one space after each.
    buffer = np.where(gap, np.uint8(32), buffer)
    keep = ~gap
    keep[1:] |= ~gap[:-1]
    text = buffer[keep]
    stop = np.flatnonzero(text == 32)
    start = np.append(0, stop + 1)[: len(stop)]
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])[:-1]
    per_text = np.add.reduceat(keep & gap, begins, dtype=np.int64) if texts else np.zeros(0, np.int64)
    words_until = np.cumsum(per_text)
    owner = np.repeat(np.arange(len(texts)), per_text)
    word = np.arange(len(stop)) - np.repeat(words_until - per_text, per_text)

    # Each byte counts by its place in its word.
    place = (np.arange(len(text)) - np.repeat(start, stop + 1 - start)) % len(POWERS)
    values = (text + np.uint64(1)) * (text != 32) * POWERS[place]
    words = mix(np.add.reduceat(values, start)) if len(start) else np.zeros(0, np.uint64)
    n = max(0, len(words) - width + 1)
    key, triple = np.zeros(n, np.uint64), np.zeros(max(0, len(words) - TRIPLE + 1), np.uint64)
    for i in range(width):
        key = key * np.uint64(FACTOR) + words[i:i + n]
    for i in range(TRIPLE):
        triple = triple * np.uint64(FACTOR) + words[i:i + len(triple)]
    whole = np.flatnonzero(owner[:n] == owner[len(owner) - n:])
    least = sliding_min(mix(triple), width - TRIPLE + 1)
    return Windows(text.tobytes(), start[whole], stop[whole + width - 1], owner[whole], word[whole], key[whole], least[whole])


def earlier_copies(w: Windows, doc_ids: np.ndarray) -> np.ndarray:
    """Mask of the windows that are equal to one of a document with a smaller id."""
    order = np.lexsort((doc_ids[w.owner], w.key))
    key, ids = w.key[order], doc_ids[w.owner][order]
    first = np.append(True, key[1:] != key[:-1])[: len(key)]
    lead = np.flatnonzero(first)[np.cumsum(first) - 1]
    found = np.zeros(len(key), bool)
    text, begin, end = w.text, w.begin[order], w.end[order]
    later = np.flatnonzero(~first)
    lead = lead[later]
    sides = (x.tolist() for x in (begin[later], end[later], begin[lead], end[lead]))
    equal = np.fromiter((text[a:b] == text[c:d] for a, b, c, d in zip(*sides)), bool, len(later))
    found[later] = equal & (ids[later] > ids[lead])
    for j in set(lead[~equal].tolist()):  # different windows with one hash: tell them apart by their words
        least: dict[bytes, int] = {}
        for i in range(j, j + int(np.searchsorted(key[j:], key[j], side="right"))):
            found[i] = ids[i] > least.setdefault(text[begin[i]:end[i]], ids[i])
    out = np.empty(len(key), bool)
    out[order] = found
    return out


SHUFFLED = "bucket int, doc_id binary, start binary, stop binary, share binary, words binary"


def _pack(sections: list[tuple[int, int, bytes]], width: int, buckets: int) -> pa.RecordBatch:
    """Settled runs of some texts or parts of them (without words), and their super-k-mers by
    bucket. Given are each part's document, the number of words before it, and its text."""
    ids, before = (np.array([s[i] for s in sections], np.int64) for i in (0, 1))
    w = find_windows([s[2] for s in sections], width)
    w.word += before[w.owner]
    settled = earlier_copies(w, ids)
    owner, start, stop = covered_runs(w.owner[settled], w.word[settled], width)
    rows = [(int(ids[0]) % buckets, ids[owner].tobytes(), start.astype("i4").tobytes(), stop.astype("i4").tobytes(), None, None)]

    go = np.flatnonzero(~settled)
    joined = (np.diff(go) == 1) & (np.diff(w.owner[go]) == 0) & (w.minimiser[go][1:] == w.minimiser[go][:-1])
    first = go[np.append(True, ~joined)[: len(go)]]
    last = go[np.append(~joined, True)[: len(go)]]
    share, bucket = np.divmod(w.minimiser[first], np.uint64(buckets))
    share, bucket = (share % np.uint64(SHARES)).astype("u1"), bucket.astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    first, last, bucket, share = first[order], last[order], bucket[order], share[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
    begin, end = w.begin[first].tolist(), w.end[last].tolist()
    compress = zstandard.ZstdCompressor(level=1).compress
    for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(bucket)]):
        packed = b"\n".join([w.text[x:y] for x, y in zip(begin[a:b], end[a:b])])
        rows.append((int(bucket[a]), ids[w.owner[first[a:b]]].tobytes(), w.word[first[a:b]].astype("i4").tobytes(), None,
                     share[a:b].tobytes(), compress(packed)))
    names = ["bucket", "doc_id", "start", "stop", "share", "words"]
    types = [pa.int32(), *[pa.binary()] * 5]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _settle(table: pa.Table, width: int) -> pa.Table:
    """The removed runs of one bucket, found in one range of minimisers after another."""
    none = np.zeros(0, np.int64)
    ids, starts, shares, texts, out = [none], [none], [none], [], [(none, none, none)]
    expand = zstandard.ZstdDecompressor().decompress
    for row in zip(*(table[name] for name in ("doc_id", "start", "stop", "share", "words"))):
        own, start, stop, share, words = (v.as_py() for v in row)
        own, start = np.frombuffer(own, np.int64), np.frombuffer(start, "i4")
        if words is None:
            out.append((own, start, np.frombuffer(stop, "i4")))
        else:
            ids.append(own)
            starts.append(start)
            shares.append(np.frombuffer(share, "u1"))
            texts += expand(words).split(b"\n")
    ids, starts, shares = map(np.concatenate, (ids, starts, shares))
    for share in range(SHARES):
        chosen = np.flatnonzero(shares == share)
        w = find_windows([texts[i] for i in chosen.tolist()], width)
        found = earlier_copies(w, ids[chosen])
        owner = chosen[w.owner[found]]
        out.append(covered_runs(ids[owner], starts[owner] + w.word[found], width))
    columns = [np.concatenate(c) for c in zip(*out)]
    return pa.table([pa.array(c.astype(np.int64)) for c in columns], names=["doc_id", "start", "end"])


def repeated_runs(docs: DataFrame, width: int = 13, buckets: int | None = None) -> DataFrame:
    """``doc_id, start, end``: runs of words to remove. Runs of one document may overlap."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    buckets = buckets or groups_for(docs, "text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for before, part in sections((text.as_py() or "").encode(), width):
                    waiting.append((doc_id, before, part))
                    size += len(part)
                    if size >= BLOCK_BYTES:
                        yield _pack(waiting, width, buckets)
                        waiting, size = [], 0
        if waiting:
            yield _pack(waiting, width, buckets)

    def settle(table: pa.Table) -> pa.Table:
        return _settle(table, width)

    packed = docs.mapInArrow(pack, SHUFFLED)
    return packed.groupBy("bucket").applyInArrow(settle, "doc_id long, start long, end long")


def remove_repeated_windows(docs: DataFrame, width: int = 13, buckets: int | None = None) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept`` (remaining words, joined by
    one space) and ``kept_sha256``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, runs in zip(batch.column(1), batch.column(2)):
                words = WORDS.findall((text.as_py() or "").encode())
                counts.append(len(words))
                for start, end in reversed(union_of(runs.as_py())):
                    del words[start:end]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            digests = [hashlib.sha256(k).hexdigest() for k in kept]
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(kept, pa.binary()).cast(pa.string()), pa.array(digests, pa.string())],
                                  names=["doc_id", "n_words", "n_removed", "kept", "kept_sha256"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = with_runs(docs, repeated_runs(docs, width, buckets))
    return found.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string")
