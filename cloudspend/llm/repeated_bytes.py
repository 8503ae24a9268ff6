"""Removal of byte strings that occur more than once, by merging sorted suffixes.

A byte is removed if a string of ``width`` bytes that covers it starts at two places or
more, in one document or several. Sorting every suffix would move each byte ``width``
times. Instead each string of ``width`` bytes is assigned to an anchor: the place within
it where the hash of the next ``GRAM`` bytes is smallest. Equal strings have equal anchors,
so it is enough to sort the suffixes that start at anchors, and to compare what stands
before the anchors as well.

1. Each block of texts sorts its anchors' suffixes and sends them as front-coded runs:
   a suffix carries the length of the prefix it shares with the one before, and the rest.
   Runs are dealt by the hash of the first ``GRAM`` bytes, which equal strings share.
2. A loser tree merges the runs of a bucket. Shared prefix lengths decide most contests,
   and bytes known to be equal are never compared again.
3. In the merged order, suffixes that share a long enough prefix are neighbours. Sorting
   these few by what stands before the anchor shows which whole strings are equal.

Of equal anchors with equal surroundings in a block, all are settled at once and one
travels, as a rule only from the first such block of a task. So passages with very many
copies don't gather in one task. Long texts are worked through in overlapping parts.

Null and empty texts have no bytes to remove. Documents are told apart by doc_id; those
without one are left as they are and not compared. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.llm.repeats import blocks, groups_for, merged_runs, mix, sliding_min, union_of, with_runs

#: Bytes whose hash makes an anchor.
GRAM = 16
#: Longer texts are cut into parts of this many bytes, which overlap.
PART_BYTES = 1 << 20
#: Anchors found more than once that a task remembers, so as not to send them again.
REMEMBERED = 1 << 15


class Anchor(NamedTuple):
    suffix: bytes  # from the anchor to the end of its last string
    before: bytes  # from the start of its first string to the anchor, reversed
    doc_id: int
    at: int  # the anchor's place in the document


def _gram_hashes(text: np.ndarray) -> np.ndarray:
    """Hashes of the GRAM bytes at each place, by doubling."""
    x, done = text.astype(np.uint64) + np.uint64(1), 1
    while done < GRAM:
        x = x[:-done] * np.uint64(0x9E3779B97F4A7C15 + 2 * done) + (x[done:] ^ (x[done:] >> np.uint64(29)))
        done *= 2
    return mix(x)


class Part(NamedTuple):
    doc_id: int
    offset: int  # its place in the document
    text: bytes


def parts_of(doc_id: int, text: bytes, width: int, size: int = PART_BYTES) -> Iterator[Part]:
    """Parts of a text; each string of ``width`` bytes lies in exactly one.

    If strings of one anchor fall into two parts, both parts have the anchor. What these two
    share is one byte too short for a string, so they are never taken for a repetition.
    """
    for at in range(0, max(1, len(text) - width + 1), size):
        yield Part(doc_id, at, text[at:at + size + width - 1])


def find_anchors(parts: list[Part], width: int) -> Iterator[tuple[Anchor, int]]:
    """Anchors of all parts with the strings assigned to each, and their hashes."""
    sizes = np.array([len(p.text) for p in parts], np.int64)
    whole = b"".join([p.text for p in parts])
    if len(whole) < width:
        return
    hashes = _gram_hashes(np.frombuffer(whole, np.uint8))
    places = np.arange(len(hashes), dtype=np.uint64)
    # The high half decides; of equal ones the leftmost place is least.
    least = sliding_min((hashes >> np.uint64(32) << np.uint64(32)) | places, width - GRAM + 1)
    inside = np.ones(len(least) + 2, bool)  # starts of strings within one text, with a border on either side
    inside[[0, -1]] = False
    ends = np.cumsum(sizes)
    for end, size in zip(ends.tolist(), sizes.tolist()):
        inside[1 + end - min(size, width - 1):1 + end] = False
    inside[-1] = False
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    same = at[1:] == at[:-1]
    first = np.flatnonzero(inside[1:-1] & ~(inside[:-2] & np.append(False, same)))
    last = np.flatnonzero(inside[1:-1] & ~(inside[2:] & np.append(same, False)))
    at = at[first].astype(np.int64)
    owner = np.searchsorted(ends, first, side="right")
    starts, ids = np.array([p.offset for p in parts], np.int64) - (ends - sizes), np.array([p.doc_id for p in parts], np.int64)
    columns = at, first, last + width, ids[owner], at + starts[owner], hashes[at]
    for i in range(0, len(at), 1 << 16):
        for a, begin, end, doc_id, place, gram in zip(*(c[i:i + (1 << 16)].tolist() for c in columns)):
            yield Anchor(whole[a:end], whole[begin:a][::-1], doc_id, place), gram


def shared(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings whose first ``known`` bytes are equal."""
    n = min(len(a), len(b))
    if a[known:n] == b[known:n]:
        return n
    differ = int.from_bytes(a[known:n], "big") ^ int.from_bytes(b[known:n], "big")
    return n - (differ.bit_length() + 7) // 8


def front_coded(suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Shared prefix lengths of sorted strings with their predecessors, and what follows."""
    lengths = [0, *map(shared, suffixes, suffixes[1:])][: len(suffixes)]
    return lengths, [s[n:] for s, n in zip(suffixes, lengths)]


def merge(runs: list[tuple[list[int], list[Anchor]]]) -> Iterator[tuple[int, Anchor]]:
    """Merge sorted runs with a loser tree; yields each anchor with the length of the prefix
    that its suffix shares with the one before.

    Each run's head knows the prefix it shares with the last winner it met. Of two heads
    the one that shares more is the smaller; only equal lengths need a look at the bytes
    that follow. Runs come with their own shared lengths, which are right after a win.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads: list[Anchor | None] = [run[1][0] if run[1] else None for run in runs] + [None] * (size - len(runs))
    known = [0 if head else -1 for head in heads]  # -1: the run has ended and loses to all others
    following = [zip(lengths[1:], anchors[1:]) for lengths, anchors in runs]

    def contest(a: int, b: int) -> tuple[int, int]:
        """Winner and loser."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if known[a] < 0:
            return a, b
        x, y = heads[a].suffix, heads[b].suffix
        n = shared(x, y, known[a])
        if x[n:n + 1] <= y[n:n + 1]:
            known[b] = n
            return a, b
        known[a] = n
        return b, a

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = contest(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while known[best] >= 0:
        yield known[best], heads[best]
        known[best], heads[best] = next(following[best], (-1, None))
        node = (best + size) >> 1
        while node:
            best, losers[node] = contest(best, losers[node])
            node >>= 1


def repeated_strings(merged: Iterator[tuple[int, Anchor]], width: int) -> Iterator[tuple[int, int, int]]:
    """``doc_id, start, end`` of the strings that sorted anchors have in common.

    Classes of suffixes that share a prefix are nested; each is settled when the sorted
    order leaves it, inner ones first.
    """
    classes: list[tuple[int, list[Anchor]]] = []
    rest: list[Anchor] = []
    for length, anchor in chain(merged, [(0, None)]):
        while classes and classes[-1][0] > length:
            prefix, members = classes.pop()
            members += rest
            rest = yield from _settle_class(prefix, members, width)
        if length >= GRAM:
            if classes and classes[-1][0] == length:
                classes[-1][1].extend(rest)
            else:
                classes.append((length, rest))
        rest = [anchor]


def _settle_class(prefix: int, members: list[Anchor], width: int) -> Iterator[tuple[int, int, int]]:
    """Strings equal between anchors whose suffixes share ``prefix`` bytes; returns the
    anchors that outer classes still need."""
    members.sort(key=lambda a: a.before)
    same = [0, *(shared(a.before, b.before) for a, b in zip(members, members[1:])), 0]
    kept, seen = [], set()
    for i, anchor in enumerate(members):
        back, least = max(same[i], same[i + 1]), max(width - prefix, width - len(anchor.suffix))
        if back >= least:
            yield anchor.doc_id, anchor.at - back, anchor.at - least + width
        # Fully repeated ones serve others only by what stands before them.
        if back < len(anchor.before) or least > width - len(anchor.suffix) or anchor.before not in seen:
            kept.append(anchor)
            seen.add(anchor.before)
    return kept


SHUFFLED = "bucket int, doc_id binary, at binary, lengths binary, rests binary, befores binary"


def _pack(parts: list[Part], width: int, buckets: int, known: set[tuple[bytes, bytes]]) -> pa.RecordBatch:
    """The strings that a block repeats as a whole (without suffixes), and its front-coded runs.

    ``known`` holds repeated anchors that the task has sent; they are settled, not sent again.
    """
    first: dict[tuple[bytes, bytes], tuple[Anchor, int]] = {}
    repeated: set[tuple[bytes, bytes]] = set()
    whole = array("q")  # doc_id, start and end, one after another

    def settle(anchor: Anchor) -> None:
        whole.extend((anchor.doc_id, anchor.at - len(anchor.before), anchor.at + len(anchor.suffix)))

    for anchor, gram in find_anchors(parts, width):
        key = anchor.suffix, anchor.before
        if key in known:
            settle(anchor)
        elif key not in first:
            first[key] = anchor, gram
        else:
            settle(anchor)
            if key not in repeated:
                repeated.add(key)
                settle(first[key][0])
    for key in repeated:
        if len(known) == REMEMBERED:
            break
        known.add(key)
    runs: dict[int, list[Anchor]] = defaultdict(list)
    for anchor, gram in first.values():
        runs[gram % buckets].append(anchor)

    numbers = lambda values, kind: np.array(values, kind).tobytes()
    rows = [(parts[0].doc_id % buckets, *(c.tobytes() for c in merged_runs(*np.array(whole, np.int64).reshape(-1, 3).T)), None, None)]
    compress = zstandard.ZstdCompressor(level=3).compress
    for bucket, run in runs.items():
        run.sort()
        lengths, rests = front_coded([a.suffix for a in run])
        sizes = [(n, len(r), len(a.before)) for n, r, a in zip(lengths, rests, run)]
        rows.append((bucket, *(compress(numbers(c, "i8")) for c in ([a.doc_id for a in run], [a.at for a in run], sizes)),
                     compress(b"".join(rests)), compress(b"".join([a.before[::-1] for a in run]))))
    names = ["bucket", "doc_id", "at", "lengths", "rests", "befores"]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 5])], names=names)


def _unpack(row: dict) -> tuple[list[int], list[Anchor]]:
    """A run from its front-coded form."""
    expand = zstandard.ZstdDecompressor().decompress
    rests, befores = expand(row["rests"]), expand(row["befores"])
    sizes = np.frombuffer(expand(row["lengths"]), "i8").reshape(-1, 3)
    ends = np.cumsum(sizes[:, 1:], axis=0).tolist()
    suffix, a, b, anchors = b"", 0, 0, []
    ids, places = (np.frombuffer(expand(row[c]), "i8").tolist() for c in ("doc_id", "at"))
    for (n, _, _), (rest, before), doc_id, at in zip(sizes.tolist(), ends, ids, places):
        suffix = suffix[:n] + rests[a:rest]
        anchors.append(Anchor(suffix, befores[b:before][::-1], doc_id, at))
        a, b = rest, before
    return sizes[:, 0].tolist(), anchors


def _settle(table: pa.Table, width: int) -> pa.Table:
    """The removed runs of one bucket."""
    rows = table.to_pylist()
    runs = [_unpack(r) for r in rows if r["rests"] is not None]
    found = [*repeated_strings(merge(runs), width)] if runs else []
    columns = [np.array(found, np.int64).reshape(-1, 3)]
    for r in rows:
        if r["rests"] is None:
            columns.append(np.stack([np.frombuffer(r[c], "i8") for c in ("doc_id", "at", "lengths")], axis=1))
    return pa.table([*map(pa.array, merged_runs(*np.concatenate(columns).T))], names=["doc_id", "start", "end"])


def repeated_runs(docs: DataFrame, width: int = 200, buckets: int | None = None) -> DataFrame:
    """``doc_id, start, end``: runs of bytes to remove. Runs of one document may overlap."""
    if width < 2 * GRAM:
        raise ValueError(f"width must be at least {2 * GRAM}")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    buckets = buckets or groups_for(docs, "text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[tuple[bytes, bytes]] = set()
        for batch in batches:
            texts = zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()))
            parts = [part for doc_id, text in texts for part in parts_of(doc_id, text.as_py() or b"", width)]
            for a, b in blocks([len(p.text) for p in parts]) if parts else ():
                yield _pack(parts[a:b], width, buckets, known)

    def settle(table: pa.Table) -> pa.Table:
        return _settle(table, width)

    return docs.mapInArrow(pack, SHUFFLED).groupBy("bucket").applyInArrow(settle, "doc_id long, start long, end long")


def remove_repeated_bytes(docs: DataFrame, width: int = 200, buckets: int | None = None) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept`` (the remaining bytes)
    and ``kept_sha256``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1), batch.column(2)):
                data, runs = (text.as_py() or "").encode(), union_of(found.as_py())
                edges = [0, *(edge for run in runs for edge in run), len(data)]
                kept = b"".join([data[a:b] for a, b in zip(edges[::2], edges[1::2])])
                rows.append((len(data), len(data) - len(kept), len(runs), kept, hashlib.sha256(kept).hexdigest()))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, types)]
            yield pa.record_batch([batch.column(0), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = with_runs(docs, repeated_runs(docs, width, buckets))
    return found.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
