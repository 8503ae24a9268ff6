"""Alignment of two vocabularies against a plain version that counts pairs in one dictionary."""

import hashlib
import os
import random
from collections import Counter

import pytest

from cloudspend.llm import alignment, queries

# Made up to hit the borders of both vocabularies; the mark in the last makes a text unfit.
PARTS = [" ", "  ", "a", "the", "thing", "in", "\n", "\t", "1", "90", "é", "##", "日本", "😀", "'s", "<|endoftext|>", "<s>", "<0x41>", "\x00", "the end", " the", "▁"]


def read(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def plain(texts):
    """Expected rows, pair by pair."""
    import sentencepiece
    import tokenizers
    a_side = tokenizers.Tokenizer.from_str(read("byte_bpe_50k.json").decode())
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_proto=read("piece_bpe_32k.model"))
    letters = {v: k for k, v in enumerate([*range(33, 127), *range(161, 173), *range(174, 256)])}
    odd = [b for b in range(256) if b not in letters]
    to_byte = {chr(b): b for b in letters} | {chr(256 + i): b for i, b in enumerate(odd)}
    found = []
    for text in texts:
        if not text:
            found.append(None)
            continue
        a = a_side.encode(" " + text, add_special_tokens=False)
        a = [(i, bytes(to_byte[c] for c in t)) for i, t in zip(a.ids, a.tokens)]
        b = [(i, bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode())
             for i in b_side.encode(text)]
        whole = (" " + text).encode()
        if b"".join(t for _, t in b) != whole or b"".join(t for _, t in a) != whole:
            found.append(None)
            continue
        spans = []
        for side in (a, b):
            at, out = 0, []
            for i, t in side:
                out.append((at, at + len(t), i))
                at += len(t)
            spans.append(out)
        links = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]]
        ends = sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]})
        groups, begin = [], 0
        for end in ends:
            groups.append("|".join(",".join(str(x[2]) for x in s if begin < x[1] <= end) for s in spans))
            begin = end
        found.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(pair for f in found if f for pair in set(f[3]))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [(f[0], f[1], f[2], len(f[3]), f[4], sum(counts[p] == best[p[0]] for p in f[3]), sum(counts[p] for p in f[3])) if f else (0, 0, 0, 0, "", 0, 0)
            for f in found]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    made = ["".join(rng.choices(PARTS[:-1], k=rng.randint(1, 40))) for _ in range(600)]
    return [None, "", " ", "a▁b", "same text", "same text", "the thing " * 300, *made, *("".join(rng.choices(PARTS, k=9)) for _ in range(50))]


@pytest.mark.parametrize("limits", [{}, {"block_bytes": 500, "fan_in": 4}])  # the second makes many sections, blocks and merges
def test_equals_pair_by_pair(spark, texts, limits):
    docs = spark.createDataFrame([(t, i, "x", "x") for i, t in enumerate(texts)], "text string, doc_id long, block string, pairs string")
    rows = alignment.align_vocabularies(docs, read("byte_bpe_50k.json").decode(), read("piece_bpe_32k.model"), **limits).collect()
    assert len(rows) == len(texts)
    found = {r.doc_id: tuple(r)[1:] for r in rows}
    for i, want in enumerate(plain(texts)):
        assert found[i] == want, repr(texts[i])


def test_query_and_empty_table(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert queries.aligned_vocabularies(spark, odd).count() == docs.count()
    assert alignment.align_vocabularies(docs.limit(0), read("byte_bpe_50k.json").decode(), read("piece_bpe_32k.model")).count() == 0
