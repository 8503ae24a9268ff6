"""SentencePiece BPE encoding and decoding of whole texts.

Texts are cut where no merge can cross, into words mostly. The words that a worker doesn't
know yet are merged together, one merge in each of them at a time.

Long chunks, and those with characters outside the vocabulary, are encoded exactly without
running the merges. A sequence of pieces is the merge result if, and only if, every two neighbours are what the merges make of the two
pieces' joined text. So each position tries its longest piece first (found for all
positions by one Aho-Corasick pass), keeps it if it fits the piece before it, and steps
back otherwise, marking positions from which no continuation exists.

Null texts count as empty; an empty text encodes to the begin and end ids alone and
decodes to an empty text. Rows are handled one by one, so repeated rows give repeated
results, and input columns other than the id and the text are ignored.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# No piece holds a space mark after another character, so no merge crosses these borders.
CHUNKS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Entries a worker keeps in each of its caches before it starts afresh, 20 MB or so.
CACHE_ENTRIES = 1 << 17
#: A longer chunk is neither merged together with others nor kept.
SHORT_CHUNK = 64
#: Characters of text whose new chunks are merged together.
GROUP = 1 << 20


def _each_bad_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("each_bad_byte", _each_bad_byte)


class PieceCodec(dict):
    """Encoder and decoder of one model. As a dict it maps a chunk of normalised text to
    its ids as little-endian 32-bit integers, and computes what it doesn't hold yet."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        norm = spec.normalizer_spec
        if (spec.trainer_spec.model_type != spec.trainer_spec.BPE or norm.precompiled_charsmap
                or not norm.add_dummy_prefix or norm.remove_extra_whitespaces):
            raise ValueError("only BPE models that keep the text as it is are supported")
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(pieces.get_piece_size())
        plain = [i for i in ids if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i)
                                        or pieces.is_unused(i))]
        self.begin, self.end = pieces.bos_id(), pieces.eos_id()
        self.score = {pieces.id_to_piece(i): pieces.get_score(i) for i in plain}
        if any(SPACE in p.lstrip(SPACE) for p in self.score):
            raise ValueError("pieces that span several words are not supported")
        byte_ids = {int(pieces.id_to_piece(i)[1:-1], 16): i for i in ids if pieces.is_byte(i)}
        self.byte_ids = [byte_ids[b].to_bytes(4, "little") for b in range(256)]
        self.surface = [b""] * len(ids)
        for i in plain:
            self.surface[i] = pieces.id_to_piece(i).replace(SPACE, " ").encode()
        for b, i in byte_ids.items():
            self.surface[i] = bytes([b])
        #: Only a leading space mark stands for the space that encoding put before the text.
        self.never_stripped = {*byte_ids.values(), pieces.unk_id()}
        self.surface[pieces.unk_id()] = spec.trainer_spec.unk_surface.encode()
        self.pieces = [pieces.id_to_piece(i) for i in ids]
        self.lengths = [len(p) for p in self.pieces]
        #: By two neighbours' ids: whether merging their joined text gives the same two pieces.
        self.fits: dict[int, bool] = {}
        # For merging many chunks at once: the id of each character, len(ids) if it has none,
        # what two neighbours merge into, and which merge comes first. -1 stands for no merge.
        by_text = {self.pieces[i]: i for i in plain}
        self.letters = np.full(0x110000, len(ids), np.int64)
        for piece, i in by_text.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i
        merges = sorted((self.pair(by_text[p[:n]], by_text[p[n:]]), i) for p, i in by_text.items()
                        for n in range(1, len(p)) if p[:n] in by_text and p[n:] in by_text)
        self.pairs, self.results = np.array([*merges, (np.iinfo(np.int64).max, -1)], np.int64).T.copy()
        self.turn = np.full(len(ids) + 1, len(ids), np.int32)
        self.turn[plain] = np.unique([-self.score[self.pieces[i]] for i in plain], return_inverse=True)[1]
        # Reversed pieces over reversed text: a match's end is where the piece starts.
        self.matcher = ahocorasick.Automaton()
        for i in plain:
            if self.merged(self.pieces[i]) == [self.pieces[i]]:
                self.matcher.add_word(self.pieces[i][::-1], i)
        self.matcher.make_automaton()
        #: For each piece, the longest other piece that it begins with, or None.
        self.shorter: list[int | None] = [None] * len(ids)
        for i in plain:
            begins = (self.matcher.get(self.pieces[i][:n][::-1], None) for n in range(self.lengths[i] - 1, 0, -1))
            self.shorter[i] = next((x for x in begins if x is not None), None)

    def merged(self, text: str) -> list[str]:
        """Apply the merges themselves: best score first, then leftmost."""
        parts = list(text)
        while len(parts) > 1:
            found = [(-self.score[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.score]
            if not found:
                break
            at = min(found)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def pair(self, left: int | np.ndarray, right: int | np.ndarray) -> int | np.ndarray:
        return left * (len(self.pieces) + 1) + right

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids that neighbours merge into, -1 where they don't."""
        pairs = self.pair(left, right)
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.results[at], -1)

    def learn(self, chunks: list[str]) -> None:
        """Merge many short chunks at once and keep their ids, but for those with characters
        outside the vocabulary.

        From the longest down, all chunks of ``size`` parts get their next merge, which makes
        them chunks of one part less.
        """
        chunks = sorted(chunks, key=len)
        letters = self.letters[np.frombuffer("".join(chunks).encode("utf-32-le"), "<u4")]
        counts = np.bincount([len(c) for c in chunks])
        longest, left = len(counts) - 1, len(chunks)
        rows, merges, which = np.empty((0, longest), int), np.empty((0, longest - 1), int), np.empty(0, int)
        for size in range(longest, 0, -1):
            letters, new = np.split(letters, [len(letters) - counts[size] * size])
            new = new.reshape(-1, size)
            rows = np.concatenate([rows, new])
            merges = np.concatenate([merges, self.merge_of(new[:, :-1], new[:, 1:])])
            which = np.concatenate([which, np.arange(left - len(new), left)])
            left -= len(new)
            more = (merges >= 0).any(axis=1)
            done = ~more & (rows < len(self.pieces)).all(axis=1)
            ids = rows[done].astype("<u4").tobytes()
            for n, i in enumerate(which[done].tolist()):
                self[chunks[i]] = ids[n * size * 4:(n + 1) * size * 4]
            rows, merges, which = rows[more], merges[more], which[more]
            if size == 1:
                break
            each, at = np.arange(len(rows)), self.turn[merges].argmin(axis=1)  # the leftmost of equals
            rows[each, at] = merges[each, at]
            rows = rows[np.arange(size) != at[:, None] + 1].reshape(len(rows), size - 1)
            merges = merges[np.arange(size - 1) != at[:, None]].reshape(len(rows), size - 2)
            for side in (at - 1, at):
                n = np.flatnonzero((side >= 0) & (side < size - 2))
                merges[n, side[n]] = self.merge_of(rows[n, side[n]], rows[n, side[n] + 1])

    def compatible(self, pair: int) -> bool:
        left, right = self.pieces[pair >> 32], self.pieces[pair & 0xFFFFFFFF]
        if len(self.fits) >= CACHE_ENTRIES:
            self.fits.clear()
        self.fits[pair] = self.merged(left + right) == [left, right]
        return self.fits[pair]

    def split(self, text: str) -> list[int]:
        """The ids of a chunk's pieces; -1 - its code point for a character outside the vocabulary."""
        last = len(text) - 1
        # At each end the matcher reports the longest piece first; the dict keeps that one.
        longest = dict(reversed([*self.matcher.iter(text[::-1])])).get
        lengths, fits = self.lengths, self.fits.get
        failed, pos, path, before, piece = 0, 0, [], -1, longest(last)
        while pos <= last:
            if piece is None:
                before, after = -1 - ord(text[pos]), pos + 1  # it merges with nothing
            else:
                after = pos + lengths[piece]
                fit = not failed >> after & 1
                if fit and before >= 0:
                    pair = before << 32 | piece
                    fit = fits(pair)
                    if fit is None:
                        fit = self.compatible(pair)
                if not fit:
                    while (piece := self.shorter[piece]) is None:  # nothing fits here: step back
                        failed |= 1 << pos
                        piece = path.pop()
                        pos -= lengths[piece]
                    before = path[-1] if path else -1
                    continue
                before = piece
            path.append(before)
            pos = after
            piece = longest(last - pos)
        return path

    def __missing__(self, chunk: str) -> bytes:
        ids = b"".join([i.to_bytes(4, "little") if i >= 0 else b"".join([self.byte_ids[b] for b in chr(-1 - i).encode()])
                        for i in self.split(chunk)])
        if len(chunk) <= SHORT_CHUNK and len(self) < CACHE_ENTRIES:
            self[chunk] = ids
        return ids

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """All ids of each text, begin and end ids included."""
        group, size = [], 0
        for text in texts:
            group.append(CHUNKS.findall(SPACE + text.replace(" ", SPACE)) if text else [])
            size += len(text or "")
            if size >= GROUP:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group: list[list[str]]) -> Iterator[np.ndarray]:
        chunks, ids = [c for found in group for c in found], []
        for start in range(0, len(chunks), CACHE_ENTRIES):  # no more than the cache can hold
            part = chunks[start:start + CACHE_ENTRIES]
            short = {c for c in set(part) if len(c) <= SHORT_CHUNK}
            new = short.difference(self)
            if len(self) + len(new) > CACHE_ENTRIES:
                self.clear()
                new = short
            if new:
                self.learn([*new])
            ids.extend(map(self.__getitem__, part))
        begin, end, start = self.begin.to_bytes(4, "little"), self.end.to_bytes(4, "little"), 0
        for found in group:
            yield np.frombuffer(b"".join([begin, *ids[start:start + len(found)], end]), "<u4")
            start += len(found)

    def decode(self, ids: np.ndarray) -> str:
        """The text of any ids; bytes that form no character become U+FFFD each."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist()))
        first = next((i for i in ids[:2].tolist() if self.surface[i]), self.begin)
        if text[:1] == b" " and first not in self.never_stripped:
            text = text[1:]
        return text.decode("utf-8", "each_bad_byte")


@functools.lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """A worker's codec, built once and kept between its tasks."""
    return PieceCodec(model)


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col`` and ``token_ids`` (array of int, begin and end included)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in batches:
            ids = [*own.encode(value.as_py() for value in batch.column(1))]
            yield pa.record_batch([batch.column(0), _lists(ids)], names=[id_col, "token_ids"])

    docs = docs.select(id_col, F.col(text_col).cast("string"))
    return docs.mapInArrow(run, f"`{id_col}` {docs.dtypes[0][1]}, token_ids array<int>")


def decode_ids(encoded: DataFrame, model: bytes, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """One row per document: ``id_col`` and the ``text`` its ids stand for (null ids: empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in batches:
            texts = [own.decode(np.array(ids or [], "<u4")) for ids in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], names=[id_col, "text"])

    encoded = encoded.select(id_col, ids_col)
    return encoded.mapInArrow(run, f"`{id_col}` {encoded.dtypes[0][1]}, text string")


def round_trip_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode and decode every text, and return what identifies both results:
    ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for ids in own.encode(value.as_py() for value in batch.column(1)):
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(ids.tobytes()).hexdigest())
                of_text.append(hashlib.sha256(own.decode(ids).encode()).hexdigest())
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()),
                                   pa.array(of_text, pa.string())],
                                  names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, "<u4"), *rows]).astype(np.int32))
