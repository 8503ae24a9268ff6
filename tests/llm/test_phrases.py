"""Phrase mining against a plain version that counts every phrase in one dictionary."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from cloudspend.llm import phrases, queries


def plain(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = lang or "und", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates, found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}, []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 100 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], start=1)]
    return sorted(out)


def rows_made(seed, n):
    rng = random.Random(seed)
    words = ["The", "of", "cat", "É", "é", "new york city", "of the", "x.y", "a\tb", "z\x1cz", "rare%d", "🙂", "end.\n", "to be or not to be", ","]
    made = [(rng.choice(["en", "fr", None]), " ".join(rng.choice(words).replace("%d", str(rng.randrange(500))) for _ in range(rng.randint(0, 30)))) for _ in range(n)]
    return [("en", None), ("en", ""), ("de", "  ."), *made, *[("en", "said again and again")] * 15, ("en", "only here though " * 40)]


def table(spark, rows):
    return spark.createDataFrame([(t, lang, i, "x") for i, (lang, t) in enumerate(rows)], "text string, lang string, doc_id long, phrase string")


def test_equals_plain_counts(spark):
    rows = rows_made(1, 600)
    found = sorted(tuple(r) for r in phrases.collocations(table(spark, rows), least=10, top=50).collect())
    assert found == plain(rows, 10, 50)


def test_what_the_sample_misses_is_found(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SAMPLE", 0)
    rows = rows_made(2, 150)
    assert sorted(tuple(r) for r in phrases.collocations(table(spark, rows), least=10).collect()) == plain(rows, 10, 2000)


def test_words_are_looked_up_in_the_sample_first(spark, monkeypatch):
    """Looking frequent phrases up in all texts would send each with its words from every block."""
    name, read = phrases.named_phrases, []

    def spy(docs, *rest):
        read.append(docs.agg(F.sum(F.length("text"))).first()[0])
        return name(docs, *rest)

    monkeypatch.setattr(phrases, "named_phrases", spy)
    rows = [("en", f"the cat {i} sat on the mat") for i in range(4000)]
    found = {r.phrase: r.a for r in phrases.frequent_phrases(table(spark, rows)).collect()}
    assert found == {"": 28000, "the": 8000, **dict.fromkeys(["cat", "sat", "on", "mat", "the cat", "sat on", "on the", "the mat", "sat on the", "on the mat", "sat on the mat"], 4000)}
    assert sum(read) < sum(len(text) for _, text in rows) / 4


def test_proposals_are_held(spark):
    rows = [("en", "the cat"), ("und", "é"), ("en", "")]
    held = phrases.Proposals().with_phrases(spark.createDataFrame(rows, "lang string, phrase string"))
    assert [held.hold(lang, [p.encode()]).all() for lang, p in rows] == [True] * 3
    assert not held.hold("fr", [b"the cat", b"cat"]).any()
    assert np.unpackbits(held.bits).sum() == 3


def test_rare_phrases_of_frequent_words_are_left_out(spark):
    chosen = phrases.Proposals().with_phrases(spark.createDataFrame([("en", p) for p in ("a", "b", "b a")], "lang string, phrase string"))
    found = {p: n for _, ps, ns, _ in phrases.count_block("en", [(b"a b a c", b"")], range(1, 6), chosen) for p, n in zip(ps, ns.tolist())}
    assert found == {b"a": 2, b"b": 1, b"b a": 1}


def test_parts_of_a_long_text_count_like_the_whole():
    text = "to be or not. to be, or not to be " * 50
    count = lambda size: sum((Counter(dict(zip(p, n.tolist()))) for _, p, n, _ in phrases.count_block(
        "en", list(phrases.pieces_of(text, size, 5)), range(6), phrases.Proposals(np.full(phrases.SLOTS // 8, 255, np.uint8)))), Counter())
    assert count(3) == count(17) == count(1 << 20)


def test_scores_beyond_64_bits(spark, monkeypatch):
    f = {"a": 3 * 10**14, "b": 7 * 10**14, "a b": 2 * 10**14}
    rows = [("en", p, p.count(" ") + 1, n) for p, n in f.items()] + [("en", "", 0, 9 * 10**15)]
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: spark.createDataFrame(rows, "lang string, phrase string, size int, a long"))
    assert phrases.collocations(None).first().score == 1000 * f["a b"] * 9 * 10**15 // (f["a"] * f["b"])


def test_query_and_empty_table(spark, odd):
    assert phrases.collocations(spark.read.parquet(f"{odd}/documents.parquet").limit(0)).count() == 0
    assert queries.phrase_collocations(spark, odd).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
