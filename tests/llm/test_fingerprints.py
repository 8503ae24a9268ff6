"""Winnowing against its definition, and the comparison with edited texts."""

import hashlib
import random

import pytest

from cloudspend.llm import fingerprints


def text_of(rng, n):
    return "".join(rng.choices("abcé 日\n", k=n))


def test_shared_passages_leave_a_common_hash():
    rng = random.Random(1)
    for _ in range(300):
        passage = text_of(rng, fingerprints.GRAM + fingerprints.WINDOW - 1)
        a, b = (fingerprints.winnow(text_of(rng, rng.randrange(90)) + passage + text_of(rng, rng.randrange(90))) for _ in "ab")
        assert set((a >> 32).tolist()) & set((b >> 32).tolist())


def test_each_window_keeps_its_rightmost_minimum():
    text = "ab" * 40 + text_of(random.Random(2), 200)
    every = fingerprints.winnow(text, 5, 1)
    hashes = (every >> 32).tolist()
    want = {max(i for i in range(k, k + 8) if hashes[i] == min(hashes[k:k + 8])) for k in range(len(hashes) - 7)}
    got = fingerprints.winnow(text, 5, 8)
    assert {*(got & 0xFFFFFFFF).tolist()} == want
    assert fingerprints.from_string(fingerprints.to_string(got)).tolist() == got.tolist()


def test_sections_of_a_long_text_change_nothing():
    rng = random.Random(3)
    for n in (12, 13, 43, 44, 700):
        text = text_of(rng, n)
        for section in (1, 2, 31, 100):
            assert fingerprints.winnow(text, section=section).tolist() == fingerprints.winnow(text).tolist()


@pytest.mark.parametrize("n", [1, 2, 60])
def test_edits_use_the_next_document(spark, n):
    rng = random.Random(n)
    texts = [None, "", "ab", "same " * 50, "same " * 50, *(text_of(rng, rng.randrange(900)) for _ in range(n))][-n:]
    ids = rng.sample(range(-500, 1000), n)
    docs = spark.createDataFrame([(1, t, i, True) for t, i in zip(texts, ids)], "part int, text string, doc_id long, follows boolean")
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(docs.repartition(5)).collect()}
    order = sorted(zip(ids, texts), reverse=True)
    assert len(rows) == n
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after, third = text or "", after or "", len(text or "") // 3
        edited = text[:len(text) - third] + after[:third]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].fingerprint == fingerprints.to_string(fingerprints.winnow(text))
        assert rows[i].edited_fingerprint == fingerprints.to_string(fingerprints.winnow(edited))
        assert rows[i].near_edited == fingerprints.likeness(fingerprints.winnow(text), fingerprints.winnow(edited))
        assert rows[i].near_next == fingerprints.likeness(fingerprints.winnow(text), fingerprints.winnow(after))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fingerprints.compare_with_edits(docs).count() == 0
    assert fingerprints.fingerprint_texts(docs).count() == 0
