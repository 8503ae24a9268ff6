"""Removal of repeated passages against brute force over small made-up documents."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from cloudspend.llm import repeated_bytes, repeated_windows, repeats


def made_up_documents(seed, n=120):
    """Random words with shared passages, copies, near copies and odd texts."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "bé", "the", "of", "x" * 9]) + str(rng.randrange(400))
    passages = [" ".join(word() for _ in range(rng.randint(5, 60))) for _ in range(6)]
    texts = []
    for _ in range(n):
        parts = [" ".join(word() for _ in range(rng.randint(0, 40))) for _ in range(3)]
        texts.append(rng.choice([" ", "\n", " \t "]).join([parts[0], rng.choice(passages), parts[1], rng.choice(passages), parts[2]]))
    texts += [texts[3], texts[3], texts[4] + " end", "x " * 500, "y x " * 300, "", None, "   ", " lead", "one", "\n".join(passages)]
    ids = rng.sample(range(1000), len(texts))
    return [(t, "other", i, 7) for t, i in zip(texts, ids)]


SCHEMA = "text string, words string, doc_id long, start int"


def without_earlier_windows(rows, width):
    first = {}
    words = {i: re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode()) for t, _, i, _ in rows}
    for i in sorted(words):
        for k in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][k:k + width]), i)
    out = {}
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - width + 1) if first[tuple(own[k:k + width])] < i for j in range(width)}
        kept = b" ".join(w for k, w in enumerate(own) if k not in gone)
        out[i] = (len(own), len(gone), hashlib.sha256(kept).hexdigest())
    return out


def test_windows_equal_brute_force(spark):
    for seed, parts in ((1, 1), (2, 7), (3, 40)):
        rows = made_up_documents(seed)
        docs = spark.createDataFrame(rows, SCHEMA).repartition(parts)
        got = repeated_windows.remove_repeated_windows(docs, buckets=5).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == without_earlier_windows(rows, 13)


def test_parts_of_a_long_text_hold_each_window_once():
    text = b"  a b  c d e\tf " * 40 + b"x" * 50 + b" end"
    words = text.split()
    for size in (1, 9, 64, 1000):
        found = []
        for before, part in repeated_windows.sections(text, 4, size):
            own = part.split()
            assert own == words[before:before + len(own)]
            found += range(before, before + len(own) - 3)
        assert found == list(range(len(words) - 3))


def test_windows_of_long_texts(spark):
    rng = random.Random(9)
    words = [str(rng.randrange(10**6)) for _ in range(500_000)]
    rows = [(" ".join(words), "other", 5, 7), ("lead " + " ".join(words[200_000:400_000]), "other", 6, 7), (" ".join(words[-20:]), "other", None, 7)]
    got = {r.doc_id: (r.n_words, r.n_removed) for r in repeated_windows.remove_repeated_windows(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {5: (500_000, 0), 6: (200_001, 200_000), None: (20, 0)}


def test_windows_with_equal_hashes_are_told_apart():
    import numpy as np
    w = repeated_windows.find_windows([b"a b c d", b"a b c e", b"a b c d"], 4)
    w.key[:] = 1
    assert repeated_windows.earlier_copies(w, np.array([5, 6, 7])).tolist() == [False, False, True]


def test_windows_of_no_documents(spark):
    assert repeated_windows.remove_repeated_windows(spark.createDataFrame([], SCHEMA)).count() == 0


def without_repeated_strings(rows, width):
    texts = {i: (t or "").encode() for t, _, i, _ in rows}
    seen = Counter(d[k:k + width] for d in texts.values() for k in range(len(d) - width + 1))
    out = {}
    for i, data in texts.items():
        gone = bytearray(len(data))
        for k in range(len(data) - width + 1):
            if seen[data[k:k + width]] > 1:
                gone[k:k + width] = b"\1" * width
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    return out


def test_bytes_equal_brute_force(spark):
    for seed, parts, width in ((4, 1, 200), (5, 7, 200), (6, 40, 64)):
        rows = made_up_documents(seed)
        docs = spark.createDataFrame(rows, SCHEMA).repartition(parts)
        got = repeated_bytes.remove_repeated_bytes(docs, width, buckets=5).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == without_repeated_strings(rows, width)


def test_merge_sorts_and_knows_shared_prefixes():
    rng = random.Random(7)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(1, 12))) for _ in range(rng.randint(1, 40))) for _ in range(11)]
    coded = [(repeated_bytes.front_coded(r)[0], [repeated_bytes.Anchor(s, b"", 0, 0) for s in r]) for r in runs]
    got = [(n, a.suffix) for n, a in repeated_bytes.merge(coded)]
    want = sorted(s for r in runs for s in r)
    assert [s for _, s in got] == want
    assert [n for n, _ in got][1:] == [len(os.path.commonprefix(pair)) for pair in zip(want, want[1:])]


def test_bytes_of_no_documents(spark):
    assert repeated_bytes.remove_repeated_bytes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bytes_of_cut_texts_equal_brute_force():
    rows = made_up_documents(8) + [("ab" * 700, "other", -1, 7), (None, "other", -2, 7)]
    texts = {i: (t or "").encode() for t, _, i, _ in rows}
    for size in (1, 37, 500):
        parts = [p for i, t in texts.items() for p in repeated_bytes.parts_of(i, t, 64, size)]
        for step in (len(parts), 11):
            known, packed = set(), []
            for a in range(0, len(parts), step):
                packed += repeated_bytes._pack(parts[a:a + step], 64, 1, known).to_pylist()
            found = repeated_bytes._settle(pa.Table.from_pylist(packed), 64).to_pylist()
            gone = {i: set() for i in texts}
            for r in found:
                gone[r["doc_id"]] |= {*range(r["start"], r["end"])}
            want = without_repeated_strings(rows, 64)
            assert {i: len(g) for i, g in gone.items()} == {i: w[1] for i, w in want.items()}


def test_bytes_of_long_texts(spark):
    rng = random.Random(10)
    long = rng.randbytes(6_000_000).hex()
    rows = [(long, "other", 1, 7), ("lead" + long[3_000_000:9_000_000], "other", 2, 7), ("-" * 3_000_000, "other", 3, 7), (long, "other", None, 7)]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in repeated_bytes.remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (12_000_000, 6_000_000, 1), 2: (6_000_004, 6_000_000, 1), 3: (3_000_000, 3_000_000, 1), None: (12_000_000, 0, 0)}


def test_merged_runs():
    rng = np.random.default_rng(1)
    owner, start = rng.integers(-3, 3, 200), rng.integers(0, 2000, 200)
    end = start + rng.integers(1, 30, 200)
    covered = {(o, i) for o, a, b in zip(owner, start, end) for i in range(a, b)}
    merged = [*zip(*repeats.merged_runs(owner, start, end))]
    assert sorted(covered) == [(o, i) for o, a, b in merged for i in range(a, b)]
    assert all(p[0] != q[0] or p[2] < q[1] for p, q in zip(merged, merged[1:]))
