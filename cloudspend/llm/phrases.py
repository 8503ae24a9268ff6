"""Phrases whose words occur together far more often than by chance, by Toivonen's method.

A phrase is frequent if it occurs at least ``least`` times among the texts of one language,
and then so are all its parts. A sample of short parts of the texts proposes phrases, with a
lower bar so that few are missed. A full pass then counts every proposed phrase and every other
one whose two longest parts are both proposed, the negative border. Frequent phrases of the
border are failures of the sample: they are proposed as well, and another pass counts what
this adds to the border, until nothing is added.

These passes know phrases by 64-bit numbers only, as nearly all of the border is rare. Each
block of text sends its numbers packed into a few thousand buckets, which are summed one by one.
The words of a frequent phrase are then looked up where it first turns up: in a part of the
sample, in the rest of it, and for what is still missing in all texts. So the phrases sent with
their words grow with the number of frequent phrases, not with that number times the blocks.

Sets of phrases reach the workers as a table of ``SLOTS`` bits, whose size doesn't depend on
the input. A phrase that shares a bit with another is only counted needlessly.

Null texts count as empty and null languages as ``und``. Repeated rows count each time;
other columns are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloudspend.llm.stored import stored

#: Bits of a table of phrases (8 MB), and of one of its rows while Spark builds it.
SLOTS, ROW_SLOTS = 1 << 26, 1 << 15
#: Text whose phrases are counted in memory before they are shuffled.
BLOCK_BYTES = 4 << 20
#: Groups in which the numbers of phrases are summed, by their highest bits.
BUCKET_BITS = 12
#: The share of all text in the sample, which consists of parts of about this many bytes.
SAMPLE, SAMPLE_BYTES = 1 / 8, 1 << 7
#: A phrase is proposed if it occurs in the sample at this share of its expected least number.
SLACK = 0.2

#: Letters in lower case, a full stop for all that ends a piece, a space for white space.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz......... ")

#: A phrase's number is this times the number of all words but the last, plus that of the last.
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_numbers(lang: str, words: Collection[bytes]) -> np.ndarray:
    """The words' numbers, the same as Spark's ``xxhash64(lang, word)``."""
    seed, digest = xxhash.xxh64_intdigest(lang.encode(), 42), xxhash.xxh64_intdigest
    return np.fromiter((digest(w, seed) for w in words), np.uint64, len(words))


def phrase_numbers(lang: str, phrases: Collection[bytes]) -> np.ndarray:
    """The phrases' numbers, from those of their words."""
    split = [p.split(b" ") for p in phrases]
    words = word_numbers(lang, [w for p in split for w in p])
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    numbers, at = np.zeros(len(split), np.uint64), np.cumsum(sizes) - sizes
    for i in range(sizes.max(initial=0)):
        more = sizes > i
        numbers[more] = numbers[more] * FACTOR + words[at[more] + i]
    return numbers


class Proposals:
    """The table of bits."""

    def __init__(self, bits: np.ndarray | None = None):
        self.bits = np.zeros(SLOTS // 8, np.uint8) if bits is None else bits

    @staticmethod
    def slot(lang: Column, phrase: Column) -> Column:
        add = lambda slot, word: (slot * F.lit(int(FACTOR) % SLOTS) + F.pmod(F.xxhash64(lang, word), F.lit(SLOTS))) % SLOTS
        return F.aggregate(F.split(phrase, " "), F.lit(0).cast("long"), add)

    def with_phrases(self, phrases: DataFrame) -> Proposals:
        """These proposals and those in ``lang, phrase``, or in ``number`` if there is one. The
        driver gets at most the whole table."""
        numbered = "number" in phrases.columns
        slot = F.pmod("number", F.lit(SLOTS)) if numbered else self.slot(F.col("lang"), F.col("phrase"))
        rows = phrases.select(F.floor(slot / ROW_SLOTS).alias("row"), (slot % ROW_SLOTS).alias("bit"))
        bits = self.bits.reshape(-1, ROW_SLOTS // 8).copy()
        for r in rows.groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits")).collect():
            bits[r.row] |= np.frombuffer(r.bits, np.uint8)
        return Proposals(bits.ravel())

    def hold(self, lang: str, phrases: list[bytes]) -> np.ndarray:
        return self.hold_numbers(phrase_numbers(lang, phrases))

    def hold_numbers(self, numbers: np.ndarray) -> np.ndarray:
        slots = numbers.view(np.int64) & SLOTS - 1
        return (self.bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def pieces_of(text: str, size: int, longest: int) -> Iterator[tuple[bytes, bytes]]:
    """A text in plain bytes, in parts of about ``size``, each with the words after it that
    phrases which begin in the part may need."""
    data, begin = text.encode().translate(PLAIN), 0
    ahead = re.compile(rb"(?: +[^ ]+){0,%d}" % (longest - 1))
    while begin < len(data):
        end = data.find(b" ", begin + size)
        end = len(data) if end < 0 else end
        yield data[begin:end], ahead.match(data, end).group()
        begin = end


class Block:
    """The words of some texts in one language, with a full stop between pieces."""

    def __init__(self, lang: str, parts: list[tuple[bytes, bytes]]):
        codes: dict[bytes, int] = defaultdict()
        codes.default_factory = codes.__len__
        node, begins = [np.array([codes[b"."]])], [np.zeros(1, bool)]
        for part, ahead in parts:
            for data, counts in ((part, True), (ahead + b" .", False)):
                words = data.replace(b".", b" . ").split()
                node.append(np.fromiter(map(codes.__getitem__, words), np.int64, len(words)))
                begins.append(np.full(len(words), counts))
        #: All different words, and at each place: its word, whether phrases that begin there
        #: count, whether it is a word and no full stop, and the word's number.
        self.words, self.node, self.begins = list(codes), np.concatenate(node), np.concatenate(begins)
        self.is_word = self.node > 0
        self.numbers = word_numbers(lang, codes)[self.node]

    def longer(self, numbers: np.ndarray, size: int) -> np.ndarray:
        """The numbers of the phrases of ``size`` words at each place, from those one word shorter."""
        return numbers[:-1] * FACTOR + self.numbers[size - 1:]


def count_numbers(block: Block, sizes: range, proposed: Proposals, before: Proposals | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each of the ``sizes``: numbers of phrases, their counts and whether they are proposed.

    Phrases of several words are counted if both of their longest parts are proposed; with
    ``before``, only if this wasn't so with those proposals.
    """
    numbers, counted = block.numbers, block.is_word
    earlier = counted if before else np.zeros(len(counted), bool)
    for size in range(1, sizes.stop):
        if size > 1:
            numbers, counted, earlier = block.longer(numbers, size), held[:-1] & held[1:], old[:-1] & old[1:]
        longest = size == sizes.stop - 1
        if size in sizes:
            found, n = np.unique(numbers[counted & ~earlier & block.begins[:len(numbers)]], return_counts=True)
            yield found, n, np.ones(len(found), bool) if longest else proposed.hold_numbers(found)
        if longest or len(numbers) < 2:
            return
        held = counted & proposed.hold_numbers(numbers)
        old = earlier & before.hold_numbers(numbers) if before else earlier


def count_block(lang: str, parts: list[tuple[bytes, bytes]], sizes: range, chosen: Proposals) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray, list[str]]]:
    """For each of the ``sizes``, the columns size, phrase, count and language of the chosen
    phrases. Size 0 stands for all words."""
    block = Block(lang, parts)
    if 0 in sizes:
        yield np.zeros(1, np.int32), [b""], np.array([np.count_nonzero(block.begins & block.is_word)]), [lang]
    numbers, node, phrases = block.numbers, block.node, block.words
    held = block.is_word & chosen.hold_numbers(numbers)
    for size in range(1, sizes.stop):
        if size > 1:  # join the phrase that begins at a word with the one at the next word
            numbers = block.longer(numbers, size)
            held = held[:-1] & held[1:] & chosen.hold_numbers(numbers)
            at = np.flatnonzero(held)
            keys, own = np.unique(node[at] * len(phrases) + node[at + 1], return_inverse=True)
            left, right = np.divmod(keys, len(phrases))
            phrases = [phrases[x] + b" " + phrases[y].rpartition(b" ")[2] for x, y in zip(left.tolist(), right.tolist())]
            node = np.zeros(len(numbers), np.int64)
            node[at] = own
        n = np.bincount(node[held & block.begins[:len(node)]], minlength=len(phrases))
        found = np.flatnonzero(n)
        if size in sizes:
            yield np.full(len(found), size, np.int32), [phrases[i] for i in found.tolist()], n[found], [lang] * len(found)
        if not len(phrases) or len(node) < 2:
            return


def over_blocks(docs: DataFrame, longest: int, count: Callable[[str, list], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``count`` makes of a language and parts of its texts, for all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for part in pieces_of(text.as_py(), BLOCK_BYTES, longest):
                    waiting[lang].append(part)
                    held += len(part[0])
                    if held >= BLOCK_BYTES:
                        for of, parts in waiting.items():
                            yield from count(of, parts)
                        waiting, held = defaultdict(list), 0
        for of, parts in waiting.items():
            yield from count(of, parts)

    return docs.select("lang", "text").mapInArrow(run, schema)


def packed(numbers: np.ndarray, known: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """``bucket, numbers, counts``: a row for each bucket, apart for known phrases."""
    bucket = (numbers >> np.uint64(64 - BUCKET_BITS)).astype(np.uint16) | known.astype(np.uint16) << BUCKET_BITS
    order = np.argsort(bucket, kind="stable")
    ends = np.cumsum(np.bincount(bucket, minlength=2 << BUCKET_BITS))

    def column(values: np.ndarray) -> pa.Array:
        offsets = np.append(0, ends * values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(values)])

    rows = pa.record_batch([pa.array(np.arange(len(ends), dtype=np.int32)), column(numbers[order]), column(n[order].astype(np.uint32))],
                           names=["bucket", "numbers", "counts"])
    return rows.take(pa.array(np.unique(bucket)))


def numbered_phrases(docs: DataFrame, sizes: range, least: int, proposed: Proposals, before: Proposals | None = None) -> DataFrame:
    """``number, known, a``: what ``count_numbers`` counts at least ``least`` times over all
    documents. The empty phrase stands for all words."""
    shared = docs.sparkSession.sparkContext.broadcast((proposed, before))

    def count(lang: str, parts: list) -> Iterator[pa.RecordBatch]:
        block = Block(lang, parts)
        found = list(count_numbers(block, sizes, *shared.value))
        if 1 in sizes:
            found.append((word_numbers(lang, [b""]), np.array([np.count_nonzero(block.begins & block.is_word)]), np.ones(1, bool)))
        if found:
            numbers, n, known = map(np.concatenate, zip(*found))
            yield packed(numbers, known, n)

    def add(rows: pa.Table) -> pa.Table:
        numbers, n = (np.frombuffer(b"".join(rows[c].to_pylist()), t) for c, t in (("numbers", np.uint64), ("counts", np.uint32)))
        order = np.argsort(numbers)
        numbers = numbers[order]
        first = np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1]))
        a = np.add.reduceat(n[order], first, dtype=np.int64)
        kept = a >= least
        known = np.full(np.count_nonzero(kept), rows["bucket"][0].as_py() >> BUCKET_BITS == 1)
        return pa.table({"number": numbers[first][kept].view(np.int64), "known": known, "a": a[kept]})

    blocks = over_blocks(docs, sizes.stop - 1, count, "bucket int, numbers binary, counts binary")
    return blocks.groupBy("bucket").applyInArrow(add, "number long, known boolean, a long")


def named_phrases(docs: DataFrame, longest: int, frequent: Proposals, wanted: Proposals) -> DataFrame:
    """``number, lang, phrase, size``: the wanted ones of the frequent phrases, with their words."""
    shared = docs.sparkSession.sparkContext.broadcast((frequent, wanted))

    def name(lang: str, parts: list) -> Iterator[pa.RecordBatch]:
        frequent, wanted = shared.value
        for size, phrases, _, langs in count_block(lang, parts, range(longest + 1), frequent):
            numbers = phrase_numbers(lang, phrases)
            columns = [pa.array(numbers.view(np.int64)), pa.array(langs, pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(size)]
            yield pa.record_batch(columns, names=["number", "lang", "phrase", "size"]).filter(pa.array(wanted.hold_numbers(numbers)))

    return over_blocks(docs, longest, name, "number long, lang string, phrase string, size int").distinct()


def sampled(docs: DataFrame, share: float, longest: int) -> DataFrame:
    """``lang, text``: short parts from all over the texts, and each part that repeats its words,
    as one text may hold all occurrences of a phrase in a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(0)
        for batch in batches:
            texts = []
            for text in batch.column(1):
                parts = list(pieces_of(text.as_py(), SAMPLE_BYTES, longest))
                words = (part.split() for part, _ in parts)
                chosen = [drawn or 2 * len(set(w)) <= len(w) for w, drawn in zip(words, (rng.random(len(parts)) < share).tolist())]
                texts.append(b" . ".join([a + b for (a, b), c in zip(parts, chosen) if c]).decode())
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], names=["lang", "text"])

    return docs.mapInArrow(run, "lang string, text string")


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5) -> DataFrame:
    """``lang, phrase, size, a``: every phrase of up to ``longest`` words with at least ``least``
    occurrences, and for each language with as many words a row of size 0 with their number."""
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    sample = stored(sampled(docs, SAMPLE, longest))
    proposed, bar = Proposals(), max(1, int(SLACK * SAMPLE * least))
    for size in range(1, longest):
        proposed = proposed.with_phrases(numbered_phrases(sample, range(size, size + 1), bar, proposed))

    counts = added = stored(numbered_phrases(docs, range(1, longest + 1), least, proposed))
    while not (failures := added.where(~F.col("known"))).isEmpty():
        before, proposed = proposed, proposed.with_phrases(failures)
        added = stored(numbered_phrases(docs, range(2, longest + 1), least, proposed, before))
        counts = counts.union(added)

    frequent = wanted = Proposals().with_phrases(counts)
    first, found = F.pmod(F.xxhash64("text"), F.lit(4)) == 0, []
    for texts in (sample.where(first), sample.where(~first), docs):
        found.append(stored(named_phrases(texts, longest, frequent, wanted).join(counts, "number").select("number", "lang", "phrase", "size", "a")))
        counts = stored(counts.join(found[-1], "number", "left_anti"))
        if counts.isEmpty():
            break
        wanted = Proposals().with_phrases(counts)
    return reduce(DataFrame.union, found).drop("number")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, same: int = 100) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases.

    A phrase with ``a`` occurrences among ``n`` words is cut where ``1000 a n / (l r)``, rounded
    down, is least; ``l`` and ``r`` are the occurrences of its parts. Phrases inside a longer
    one with at least ``same`` percent of their occurrences are left out.
    """
    found = frequent_phrases(docs, least, longest)
    words, cut = F.split("phrase", " "), F.col("cut")
    cuts = found.where("size > 1").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"left": F.array_join(F.slice(words, 1, cut), " "), "right": F.array_join(F.slice(words, cut + 1, F.col("size")), " ")})
    part = lambda side, name: found.where("size > 0").select("lang", F.col("phrase").alias(side), F.col("a").alias(name))
    totals = found.where("size = 0").select("lang", F.col("a").alias("n"))
    score = F.expr("(1000 * cast(a AS decimal(16,0)) * cast(n AS decimal(16,0))) div (cast(l AS decimal(19,0)) * cast(r AS decimal(19,0)))")
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang").withColumn("score", score)
    scored = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))

    longer = cuts.where("cut = 1").select("lang", F.col("right").alias("phrase"), F.col("a").alias("longer"))
    longer = longer.union(cuts.where("cut = size - 1").select("lang", "left", "a")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < same * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = alone.select("lang", "phrase", "a", "least.l", "least.r", "n", "least.score").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
