"""Spans of personal data against the formats applied with Python's own regular expressions.

All names, numbers and addresses are made up for the tests.
"""

import hashlib
import random
import re

from cloudspend.llm import personal_data

FORMATS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
           "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    spans = []
    for rank, (kind, pattern) in enumerate(FORMATS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                     "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if valid:
                spans.append((m.start(), rank, kind, m.end()))
    return [f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans)]


def card(rng):
    body = "4" + "".join(rng.choices("0123456789", k=14))
    return next(body + d for d in "0123456789" if luhn(body + d))


def test_base_spans_equal_the_formats(spark):
    rng = random.Random(1)
    parts = ["a@b.c", "x.y@", "@", "m-1@q-r.com.", "..", ".", "-", "_", " ", "  ", "1.2.3.4", "256.1.1.1", "007.0.0.255", "+1 (555) 010-9999",
             "+", "(", ")", "4111 1111 1111 1111", "4111111111111112", "12", "7", "é", "日本", "😀", "\n", "c@d.e_f@g.h"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(1500)]
    texts += [None, "", "1 " * 30000, "9" * 40000, "a" * 60000, "a@b" + ".c" * 20000, "+1" * 20000, "a.b" * 20000 + "@"]
    docs = spark.createDataFrame([("x", t, i, "y") for i, t in enumerate(texts)], "base string, text string, doc_id long, kind string")
    rows = {r.doc_id: r for r in personal_data.summary(personal_data.find_personal_data(docs)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        want = expected(text)
        assert rows[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), repr(text[:200])
        assert [rows[i][f"n_{k}"] for k in FORMATS] == [sum(w.startswith(k) for w in want) for k in FORMATS]
        assert {*want} <= {*rows[i].spans.split(","), ""}


def test_context_finds_what_no_format_knows(spark):
    rng = random.Random(2)
    texts = [f"please charge my card {card(rng)} today" for _ in range(12)]
    mistyped = "4000123412341235"
    texts += [f"please charge my card {mistyped} today", f"noted {mistyped} elsewhere", "part number 8000123412341239 fits"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").withColumn("n_chars", personal_data.F.lit(1))
    rows = {r.doc_id: r.spans for r in personal_data.summary(personal_data.find_personal_data(docs)).collect()}
    assert rows[12] == "card:22:38" and rows[13] == "card:6:22" and rows[14] == ""
    clean = {r.doc_id: r for r in personal_data.without_personal_data(docs).collect()}
    assert clean[0].text == clean[12].text == "please charge my card <card> today" and clean[13].text == "noted <card> elsewhere"
    assert clean[14].text == texts[14] and clean[14].n_chars == 1 and clean[0].n_chars == 34


def test_context_finds_other_spellings(spark):
    rng = random.Random(3)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    texts = [f"please call me on +1 ({digits(3)}) 555-{digits(4)} tonight" for _ in range(12)]
    texts += [f"you can write to {name}@mail.example soon" for name in "ann ben cem dee eva fay gus hal ida jon kim lee".split()]
    texts += [f"please charge my card {card(rng)} today" for _ in range(12)]
    unseen = {"please call me on (017) 555-7713 tonight": "please call me on <phone> tonight",
              "please call me on +1 (017) 555-7714 10.0.0.1": "please call me on <phone> <ip>",
              "you can write to mia (at) mail.example soon": "you can write to <email> soon",
              "you can write to jörg@müller.example soon": "you can write to <email> soon",
              "please charge my card 4000 1234 1234 1235 today": "please charge my card <card> today",
              "part (017) 555-7719 fits, look at mail.example": "part (017) 555-7719 fits, look at mail.example"}
    docs = spark.createDataFrame([*enumerate([*texts, *unseen])], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.without_personal_data(docs).collect()}
    assert [clean[i] for i in range(len(texts), len(clean))] == [*unseen.values()]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.find_personal_data(docs).count() == 0
    assert personal_data.without_personal_data(docs).columns == ["doc_id", "text"]
