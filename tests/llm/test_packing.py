"""Packing: every token has one place, sequences are gapless and nearly as few as possible."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from cloudspend.llm import packing, queries
from cloudspend.llm.byte_level import ByteLevelCodec, sections

# Made up to hit the borders of the splitter.
PARTS = [" ", "  ", "a", "the", "th", "\n", "\t", "1", "90", "é", "##", "日本", "😀", "'s", "<|endoftext|>", "\x00", "\x1c", "՘", " "]


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        return file.read()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = ["".join(rng.choices(PARTS, k=rng.randint(1, 40))) for _ in range(1000)]
    sizes = [2046, 2047, 2048, 4095, 4096, 10_000]
    return [None, "", "same", "same", *(" a" * n for n in sizes), *made, *(" word" * rng.randint(1, 900) for _ in range(300))]


@pytest.mark.parametrize("special", [True, False])
def test_ids_equal_the_library(vocabulary, texts, special):
    from tokenizers import Tokenizer
    library, own = Tokenizer.from_str(vocabulary), ByteLevelCodec(vocabulary, special)
    library.encode_special_tokens = not special
    for text in filter(None, texts):
        ids = own.encode(text).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, repr(text)
        assert b"".join(own.surface[i] for i in ids) == text.encode()
        assert [i for s in sections(text, 7) for i in own.encode(s).tolist()] == ids


def test_pieces_cover_documents_and_fill_sequences(spark, vocabulary, texts):
    from tokenizers import Tokenizer
    library = Tokenizer.from_str(vocabulary)
    docs = spark.createDataFrame([(t, i, "x", "x") for i, t in enumerate(texts)], "text string, doc_id long, ids string, piece string")
    rows = packing.pack_documents(docs.coalesce(1), vocabulary).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        found[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    total = 0
    for i, text in enumerate(texts):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        total += len(want)
        pieces = sorted(found[i], key=lambda r: r.piece)
        assert b"".join(r.ids for r in pieces) == np.array(want, "<u4").tobytes()
        assert [r.piece for r in pieces] == list(range(-(-len(want) // 2048)))
        assert [r.start for r in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
        assert all(r.length == 2048 for r in pieces[1:])
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= 1.02 * total / 2048 + 1


def test_the_fullest_sequence_closes_first():
    bins = packing.OpenSequences(10, most=2)
    assert [bins.place(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]
    assert bins.place(3) == (0, 6)  # the one with 3 free tokens had closed
    assert bins.place(2) == (2, 8)
    assert bins.place(1) == (0, 9)


def test_query_and_empty_table(spark, odd, vocabulary):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    rows = queries.packed_sequences(spark, odd).collect()
    assert len({(r.doc_id, r.piece) for r in rows if r.doc_id is not None}) >= docs.where("doc_id is not null").select("doc_id").distinct().count()
    assert all(0 <= r.ids_crc32 < 1 << 32 for r in rows)
    assert any(r.length == 1 and r.ids_crc32 == zlib.crc32(b"\0" * 4) for r in rows)
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0
