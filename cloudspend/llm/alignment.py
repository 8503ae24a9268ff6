"""Which tokens of two vocabularies stand for the same text, over a whole corpus.

Each text is encoded by a byte-level vocabulary (A) and a SentencePiece vocabulary (B). Byte
offsets where tokens of both end cut the text into groups. Two tokens are linked where their
bytes overlap, and a pair of ids counts once for each document that holds it linked.

The pairs are counted outside memory. Blocks of documents write their pair-document records
as compressed runs, sorted by A id, then B id, and dealt by A id into ``RADIXES`` shares. The
runs' counts are merged with heaps, some hundred at a time, until each share has one run.
Its order yields each A id's highest count in passing. The records then stream past the
counts of their share and give back what each document gets from it.

Texts that are null or empty, or whose tokens spell other bytes than a space and the text,
have no tokens: all their numbers are 0 and ``groups`` is empty. Every row counts as a
document of its own, repeated rows too; a null id stays null; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudspend.llm.byte_level import SECTION, byte_level_codec, sections
from cloudspend.llm.stored import stored

RADIXES = 16
#: Text of the documents whose records make one run for each share.
BLOCK_BYTES = 4 << 20
#: Runs merged at once, and blocks whose records pass the counts of a share in one task.
FAN_IN = 256

RUNS = "block long, radix int, pairs binary, documents binary, records binary, summary binary"


def packed(*columns: np.ndarray) -> bytes:
    """Columns of equal length as compressed 64-bit integers. Differences within a column
    are kept instead of its values, as they are smaller."""
    return zstandard.ZstdCompressor(level=1).compress(b"".join([np.diff(c.astype("<i8"), prepend=0).tobytes() for c in columns]))


def unpacked(data: bytes, columns: int) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.ZstdDecompressor().decompress(data), "<i8").reshape(columns, -1), axis=1)


class Aligner:
    """Aligns sections of texts and writes their groups."""

    def __init__(self, tokenizer_json: str, model: bytes):
        import sentencepiece

        self.a = byte_level_codec(tokenizer_json, False)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.get_piece_size())]
        self.b_surface = [bytes([int(p[1:-1], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in pieces]
        self.a_size, self.b_size = (np.array([len(t) for t in s]) for s in (self.a.surface, self.b_surface))
        # Each id's text in a group: within its side, or as the side's last.
        a, b = range(len(self.a_size)), range(len(self.b_size))
        self.spelled = [f"{i}{mark}" for ids, mark in ((a, ","), (a, "|"), (b, ","), (b, ";")) for i in ids]
        self.first = np.cumsum([0, len(a), len(a), len(b)])

    def align(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int, int, str] | None]]:
        """Of several sections, each of which begins with a space: the owner and the pair of ids
        of each link, and for each section its numbers of tokens and groups and the groups'
        text, or None if B's tokens spell another text."""
        of_a = [self.a.encode(p) for p in parts]
        of_b = [np.array(ids, np.int64) for ids in self.b.encode([p[1:] for p in parts], num_threads=1)]
        fine = [b"".join(map(self.b_surface.__getitem__, ids.tolist())) == p.encode() for ids, p in zip(of_b, parts)]
        chosen = np.flatnonzero(fine)
        results: list = [None] * len(parts)
        if not len(chosen):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), results
        a, b = np.concatenate([of_a[i] for i in chosen]).astype(np.int64), np.concatenate([of_b[i] for i in chosen])
        # Sections follow one another, so their borders are common ends of both sides.
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        until_a, until_b = np.cumsum([len(of_a[i]) for i in chosen]), np.cumsum([len(of_b[i]) for i in chosen])
        last = a_end[until_a - 1]
        ends = np.union1d(a_end, b_end)
        at_a, at_b = np.searchsorted(a_end, ends), np.searchsorted(b_end, ends)
        owner = chosen[np.searchsorted(last, ends)]

        common = np.flatnonzero((a_end[at_a] == ends) & (b_end[at_b] == ends))
        a_last, b_last = at_a[common], at_b[common]  # the last token of each group
        groups = np.searchsorted(ends[common], last, side="right")
        a_code, b_code = a + self.first[0], b + self.first[2]
        a_code[a_last] += self.first[1]
        b_code[b_last] += self.first[3] - self.first[2]
        # A token comes after all tokens of earlier groups, and B's after A's of its own group.
        in_order = np.empty(len(a) + len(b), np.int64)
        before = np.append(-1, b_last)[np.searchsorted(a_last, np.arange(len(a)))] + 1
        in_order[np.arange(len(a)) + before] = a_code
        in_order[np.arange(len(b)) + a_last[np.searchsorted(b_last, np.arange(len(b)))] + 1] = b_code
        words = list(map(self.spelled.__getitem__, in_order.tolist()))
        begin_a = begin_b = begin_group = 0
        for i, x, y, g in zip(chosen.tolist(), until_a.tolist(), until_b.tolist(), groups.tolist()):
            results[i] = x - begin_a, y - begin_b, g - begin_group, "".join(words[begin_a + begin_b:x + y])
            begin_a, begin_b, begin_group = x, y, g
        return owner, a[at_a] << 32 | b[at_b], results


def counted(owner: np.ndarray, pair: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Records sorted by pair, then owner, with equal ones added up."""
    order = np.lexsort((owner, pair))
    owner, pair, times = owner[order], pair[order], times[order]
    first = np.flatnonzero(np.append(True, (np.diff(pair) != 0) | (np.diff(owner) != 0))[: len(pair)])
    return owner[first], pair[first], np.add.reduceat(times, first) if len(first) else times


def _block(aligner: Aligner, block: int, doc_ids: list[int | None], texts: list[str | None], section: int) -> list[tuple]:
    """The runs of some documents, and a row with what is known of them already."""
    totals, digests = np.zeros((len(texts), 3), np.int64), [hashlib.sha256() for _ in texts]
    bad, records, waiting, size = set(), [], [], 0
    parts = ((i, s) for i, t in enumerate(texts) if t for s in sections(" " + t, section))
    for i, part in itertools.chain(parts, [(None, "")]):
        if waiting and (i is None or size + len(part) > section):
            owners = np.array([w[0] for w in waiting])
            owner, pair, results = aligner.align([w[1] for w in waiting])
            records.append(counted(owners[owner], pair, np.ones(len(pair), np.int64)))
            for own, result in zip(owners.tolist(), results):
                if result is None:
                    bad.add(own)
                else:
                    digests[own].update((";" if totals[own, 2] else "").encode() + result[3][:-1].encode())
                    totals[own] += result[:3]
            waiting, size = [], 0
        waiting.append((i, part))
        size += len(part)
    totals[list(bad)] = 0
    owner, pair, times = counted(*map(np.concatenate, zip(*records))) if records else np.zeros((3, 0), np.int64)
    good = ~np.isin(owner, list(bad))
    owner, pair, times = owner[good], pair[good], times[good]

    n_links = totals[:, 0] + totals[:, 1] - totals[:, 2]
    groups = [d.hexdigest() if n else "" for d, n in zip(digests, n_links.tolist())]
    summary = pa.record_batch([pa.array(doc_ids, pa.int64()), *map(pa.array, totals.T), pa.array(n_links), pa.array(groups, pa.string())],
                              names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, summary.schema) as writer:
        writer.write_batch(summary)
    rows = [(block, None, None, None, None, sink.getvalue().to_pybytes())]
    radix = (pair >> 32) % RADIXES
    for r in np.unique(radix).tolist():
        own = np.flatnonzero(radix == r)
        first = np.flatnonzero(np.diff(pair[own], prepend=-1))
        rows.append((block, r, packed(pair[own[first]]), packed(np.diff(np.append(first, len(own)))), packed(owner[own], times[own]), None))
    return rows


def _blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[tuple[list[int | None], list[str | None]]]:
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc_id)
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= block_bytes or len(ids) >= 1 << 16:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def pair_records(docs: DataFrame, tokenizer_json: str, model: bytes, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The runs of all documents by block and share, and each block's summary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, first = Aligner(tokenizer_json, model), TaskContext.get().partitionId() << 32
        for i, (ids, texts) in enumerate(_blocks(batches, block_bytes)):
            columns = zip(*_block(aligner, first + i, ids, texts, min(SECTION, block_bytes)))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int32(), *[pa.binary()] * 4])],
                                  names=["block", "radix", "pairs", "documents", "records", "summary"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, RUNS)


def _merge(key: tuple, runs: pa.Table) -> pa.Table:
    """One run with the sums of several."""
    sides = zip(*([unpacked(v.as_py(), 1)[0].tolist() for v in runs[name]] for name in ("pairs", "documents")))
    merged = heapq.merge(*(zip(pairs, documents) for pairs, documents in sides))
    found = [(pair, sum(n for _, n in same)) for pair, same in itertools.groupby(merged, operator.itemgetter(0))]
    pairs, documents = np.array(found, np.int64).T
    return pa.table({"block": [key[1].as_py()], "radix": pa.array([key[0].as_py()], pa.int32()), "pairs": [packed(pairs)], "documents": [packed(documents)]})


def corpus_counts(runs: DataFrame, blocks: int, fan_in: int = FAN_IN) -> DataFrame:
    """One row for each share: its pairs and in how many documents each is linked."""
    while True:
        blocks = -(-blocks // fan_in)
        runs = runs.select("radix", F.pmod(F.xxhash64("block"), F.lit(max(1, blocks))).alias("block"), "pairs", "documents")
        runs = runs.groupBy("radix", "block").applyInArrow(_merge, "block long, radix int, pairs binary, documents binary")
        if blocks <= 1:
            return runs
        runs = stored(runs)


def _give_back(runs: pa.Table, counts: pa.Table) -> pa.Table:
    """What the documents of some blocks get from the pairs of one share."""
    pairs, documents = (unpacked(counts[name][0].as_py(), 1)[0] for name in ("pairs", "documents"))
    first = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
    best = documents == np.repeat(np.maximum.reduceat(documents, first), np.diff(np.append(first, len(pairs))))
    given = []
    for row in zip(*(runs[name] for name in ("pairs", "documents", "records"))):
        own, times_each, records = (v.as_py() for v in row)
        place = np.repeat(np.searchsorted(pairs, unpacked(own, 1)[0]), unpacked(times_each, 1)[0])
        owner, times = unpacked(records, 2)
        totals = np.zeros((2, owner.max() + 1), np.int64)
        np.add.at(totals[0], owner, times * best[place])
        np.add.at(totals[1], owner, times * documents[place])
        given.append(packed(*totals))
    return pa.table({"block": runs["block"], "totals": pa.array(given, pa.binary())})


def _finish(summaries: pa.Table, given: pa.Table) -> pa.Table:
    """A block's documents with the sums of what all shares gave them."""
    docs = pa.ipc.open_stream(summaries["summary"][0].as_py()).read_all()
    totals = np.zeros((2, len(docs)), np.int64)
    for part in given["totals"]:
        part = unpacked(part.as_py(), 2)
        totals[:, :part.shape[1]] += part
    return docs.append_column("n_best", pa.array(totals[0])).append_column("count_sum", pa.array(totals[1]))


def align_vocabularies(docs: DataFrame, tokenizer_json: str, model: bytes, block_bytes: int = BLOCK_BYTES, fan_in: int = FAN_IN) -> DataFrame:
    """One row per document: ``doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best,
    count_sum``.

    ``n_best`` counts the links whose pair is, corpus-wide, in as many documents as any pair
    with its A id; ``count_sum`` adds up these numbers of documents over all links.
    ``groups_sha256`` is the digest of the groups' ids, ``a1,a2|b1;a3|b2``.
    """
    runs = stored(pair_records(docs, tokenizer_json, model, block_bytes))
    summaries, records = runs.where("radix is null").select("block", "summary"), runs.where("radix is not null")
    blocks = summaries.count()
    slices = F.lit(-(-blocks // fan_in) or 1)
    counts = corpus_counts(records, blocks, fan_in).select("radix", F.explode(F.sequence(F.lit(0), slices - 1)).alias("slice"), "pairs", "documents")
    dealt = records.select("radix", F.pmod(F.xxhash64("block"), slices).cast("int").alias("slice"), "block", "pairs", "documents", "records")
    given = dealt.groupBy("radix", "slice").cogroup(counts.groupBy("radix", "slice")).applyInArrow(_give_back, "block long, totals binary")
    return summaries.groupBy("block").cogroup(given.groupBy("block")).applyInArrow(
        _finish, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
