"""Personal data in texts: fixed formats first, then identifiers found by their context.

E-mail addresses, IP addresses, card and phone numbers that match their format are certain.
They serve as seeds: the words around them become patterns, each together with the rough form
of what it surrounds. A pattern is as sure of a kind as the share of its different values that
are of that kind; a value is as sure as its surest pattern. Scores pass between patterns and
values for a few rounds. Values that reach the asked confidence are identifiers wherever
they stand, though no format knows them: a mistyped card number, a phone number without its
country code, or an e-mail address written with "(at)".

Everything is a DataFrame expression. Spans are ``kind, start, end`` in code points, end
exclusive. Null texts count as empty and hold nothing. Documents are told apart by doc_id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudspend.llm.stored import stored

KINDS = ["email", "ip", "card", "phone"]
# Possessive quantifiers and the look at the character before change no match: they keep
# the search linear on long runs of letters or digits.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A quick sign that a text may hold the kind at all.
SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}
_WORD, _DOT = r"[\p{L}\p{N}-]++", r"(?:\.|\s?[\[({<]\s?(?i:dot)\s?[\])}>]\s?|\s(?i:dot)\s)"
_AT = r"(?:\s?@\s?|\s?[\[({<]\s?(?i:at)\s?[\])}>]\s?|\s(?i:at)\s)"
_GAP = r"[\x20\x{A0}()./\x{2010}-\x{2013}-]{0,3}"
#: Anything else that could be an identifier: addresses with any letters or with "at" and "dot"
#: spelled out; four numbers joined by dots; long numbers, whole or in fours; and other numbers
#: of 7 to 15 digits with spaces, brackets and marks between them.
OTHER = (rf"(?<![\p{{L}}\p{{N}}._%+-])[\p{{L}}\p{{N}}._%+-]++(?:@{_WORD}(?:{_DOT}{_WORD})*+|{_AT}{_WORD}(?:{_DOT}{_WORD})++)"
         r"|(?<![\p{L}\p{N}])(?:[0-9]{1,4}(?:\.[0-9]{1,4}){3}|[0-9]{12,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3}"
         rf"|(?:\+|\((?=\+?[0-9]{{1,5}}\))){{0,2}}[0-9](?:{_GAP}[0-9]){{6,14}})(?![\p{{L}}\p{{N}}])")
#: A quick sign that a text may hold such a thing.
OTHER_SIGN = rf"@|[0-9](?:{_GAP}[0-9]){{3}}|[\[({{<]\s?(?i:at)\s?[\])}}>]|\s(?i:at)\s{_WORD}{_DOT}\p{{L}}"
SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"


def located(text: Column, pattern: str, kind: Column) -> Column:
    """All matches as spans. The lengths of matches and of what lies between give the places."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values)), values,
                       lambda gap, value: F.struct(F.char_length(gap).alias("gap"), value.alias("value")))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + F.char_length(step["value"])
        span = F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"), step["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.aggregate(steps, empty, add, lambda done: done["spans"])


def passes_luhn(digits: Column) -> Column:
    """Every second digit from the right is doubled; the sum of all digits ends in 0."""
    def value(digit: Column, i: Column) -> Column:
        n = digit.cast("int") * (i % 2 + 1)
        return n - F.when(n > 9, 9).otherwise(0)

    values = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)), value)
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{part}(?:\.{part}){{3}}$"),
        "card": F.when(F.char_length(digits).between(14, 19), passes_luhn(digits)).otherwise(False),
        "phone": F.char_length(digits).between(10, 15),
    }[kind]


def base_spans(text: Column) -> Column:
    """Spans of all kinds that match their format, by start, then in the order of KINDS."""
    def of(kind: str) -> Column:
        matches = located(text, FORMATS[kind], F.lit(kind))
        valid = F.filter(matches, lambda s: is_valid(kind, s["value"]))
        return F.when(text.rlike(SIGNS[kind]), valid).otherwise(F.array().cast(SPAN))

    return in_order(F.concat(*map(of, KINDS)))


def in_order(spans: Column) -> Column:
    rank = lambda s: F.array_position(F.lit(KINDS), s["kind"])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s["end"].alias("end"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda s: s["span"])


def replaced(text: Column, spans: Column, mark: Callable[[Column, Column], Column]) -> Column:
    """The text with ``mark(at, span)`` in place of each span, where ``at`` is the end of the spans before."""
    def replace(done: Column, span: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["text"], kept, mark(done["at"], span)).alias("text"))

    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.char_length(text)))
    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), replace, rest)


def form(value: Column) -> Column:
    """What a value looks like, however it is written: an address, four numbers joined by dots,
    or a number with as many digits as cards have, or fewer."""
    digits = F.char_length(F.regexp_replace(value, "[^0-9]", ""))
    return (F.when(value.rlike(r"[@\p{L}]"), "address").when(value.rlike(r"^[0-9]+(?:\.[0-9]+){3}$"), "dotted")
            .when(digits >= 14, "long").otherwise("short"))


def patterns(text: Column, span: Column) -> Column:
    """What surrounds a span: the two words before it, and the words on either side; each
    with the form of the value."""
    before = F.lower(F.substring(text, F.greatest(span["start"] - 59, F.lit(1)), F.least(span["start"], F.lit(60))))
    after = F.lower(F.substring(text, span["end"] + 1, F.lit(40)))
    words = F.regexp_replace(F.regexp_extract(before, r"(\S*\s*\S+\s*)$", 1), r"\s+", " ")
    sides = F.concat_ws(" _ ", F.regexp_extract(before, r"(\S*)\s*$", 1), F.regexp_extract(after, r"^\s*(\S*)", 1))
    return F.array(*(F.concat(around, F.lit("\t"), form(span["value"])) for around in (words, sides)))


def learn_values(mentions: DataFrame, support: int, confidence: float, rounds: int) -> DataFrame:
    """``value, kind`` of the values without a certain kind that their patterns give one.

    ``mentions`` has ``pattern, value, kind`` (null: not certain).
    """
    edges = stored(mentions.groupBy("pattern", "value").agg(F.max("kind").alias("kind")))
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= support)
    certain = edges.where("kind IS NOT NULL").select("value", "kind", F.lit(1.0).alias("score"))
    scored = certain.distinct()
    for _ in range(rounds):
        sure = (edges.select("pattern", "value").join(scored, "value").groupBy("pattern", "kind")
                .agg(F.sum("score").alias("sum"), F.count("*").alias("hits")).join(sizes, "pattern")
                .where((F.col("hits") >= support) & (F.col("sum") >= confidence * F.col("n")))
                .select("pattern", F.col("kind").alias("own"), (F.col("sum") / F.col("n")).alias("score")))
        best = F.max(F.struct("score", "own"))
        learned = (edges.where("kind IS NULL").join(sure, "pattern").groupBy("value").agg(best.alias("best"))
                   .select("value", F.col("best.own").alias("kind"), F.col("best.score").alias("score")))
        scored = certain.distinct().unionByName(learned.join(certain, "value", "left_anti"))
    return learned.join(certain, "value", "left_anti").select("value", "kind")


def find_personal_data(docs: DataFrame, support: int = 5, confidence: float = 0.8, rounds: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, its ``base`` spans and ``learned`` ones.

    A pattern counts if it surrounds at least ``support`` different certain values.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long"), text.alias("text")).withColumn("base", base_spans(F.col("text")))
    # Found spans are blanked out, so that what stands next to them is seen by itself.
    blank = lambda at, s: F.repeat(F.lit("\0"), s["end"] - F.greatest(s["start"], at))
    docs = docs.withColumn("rest", F.when(F.size("base") > 0, replaced(F.col("text"), F.col("base"), blank)).otherwise(F.col("text")))
    other = F.when(F.col("rest").rlike(OTHER_SIGN), located(F.col("rest"), OTHER, F.lit(None).cast("string")))
    spans = F.concat("base", F.coalesce(other, F.array().cast(SPAN)))
    around = F.transform(spans, lambda s: F.struct(s.alias("span"), patterns(F.col("text"), s).alias("patterns")))
    found = stored(docs.select("doc_id", "base", around.alias("around")))

    mentions = found.select("doc_id", F.explode("around").alias("m")).select("doc_id", "m.span.*", "m.patterns")
    values = learn_values(mentions.select(F.explode("patterns").alias("pattern"), "value", "kind"), support, confidence, rounds)
    learned = (mentions.where("kind IS NULL").drop("kind", "patterns").join(values, "value")
               .groupBy("doc_id").agg(F.collect_set(F.struct("kind", "start", "end", "value")).alias("learned")))
    return (found.select("doc_id", "base").join(learned, "doc_id", "left")
            .select("doc_id", "base", F.coalesce("learned", F.array().cast(SPAN)).alias("learned")))


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def summary(found: DataFrame) -> DataFrame:
    """Counts of the base spans by kind, their digest, and all spans as text."""
    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(as_text(F.col("base")), 256).alias("base_sha256"),
                        as_text(in_order(F.concat("base", "learned"))).alias("spans"))


def without_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind in angle brackets, and ``n_chars``,
    where there is one, to match; other columns and the other texts stay as they are."""
    found = find_personal_data(docs).select("doc_id", in_order(F.concat("base", "learned")).alias("_spans")).where(F.size("_spans") > 0)

    mark = lambda at, s: F.when(s["start"] >= at, F.concat(F.lit("<"), s["kind"], F.lit(">"))).otherwise("")
    cleaned = replaced(F.col("text"), F.col("_spans"), mark)
    joined = docs.join(found, "doc_id", "left")
    columns = {c: F.col(c) for c in docs.columns} | {"text": F.when(F.col("_spans").isNull(), F.col("text")).otherwise(cleaned)}
    out = joined.select(F.col("_spans").isNotNull().alias("_changed"), *(c.alias(n) for n, c in columns.items()))
    if "n_chars" in docs.columns:
        size = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(F.col("_changed"), size).otherwise(F.col("n_chars")))
    return out.select(docs.columns)
