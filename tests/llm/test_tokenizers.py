"""Encoding, decoding and counting against the libraries that own the vocabularies."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import Row

from cloudspend.llm import queries, sentencepiece_codec, token_counts

SCHEMA = "text string, doc_id long, token_ids string, n_tokens string"
# Made up to hit the borders of both splitters.
PARTS = [" ", "  ", "a", "the", "th", "in", "▁", "\n", "\t", "1", "90", "é", "ö", "##", "!!", "日本", "😀", "'s", "'", "E",
         "<|endoftext|>", "<s>", "<0x41>", "\x00", " ", "՘"]


def vocabulary(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = ["".join(rng.choices(PARTS, k=rng.randint(1, 30))) for _ in range(1500)]
    return [None, "", " ", "▁", "x" * 5000, "ab " * 30000, " " * 300 + "x", "same", "same", *made]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(t, i, "other", "other") for i, t in enumerate(texts)], SCHEMA)


def test_ids_and_text_equal_the_library(docs, texts):
    import sentencepiece
    model = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = sentencepiece_codec.encode_texts(docs, model)
    ids = {r.doc_id: r.token_ids for r in encoded.collect()}
    decoded = {r.doc_id: r.text for r in sentencepiece_codec.decode_ids(encoded, model).collect()}
    digests = {r.doc_id: r for r in sentencepiece_codec.round_trip_digests(docs, model).collect()}
    assert len(ids) == len(texts)
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_bos=True, add_eos=True)
        assert ids[i] == want
        assert decoded[i] == library.decode(want)
        assert digests[i] == Row(doc_id=i, n_tokens=len(want), ids_sha256=hashlib.sha256(np.array(want, "<u4").tobytes()).hexdigest(),
                                 decoded_sha256=hashlib.sha256(library.decode(want).encode()).hexdigest())


def test_new_words_are_merged_together():
    import sentencepiece
    model = vocabulary("piece_bpe_32k.model")
    library, own, rng = sentencepiece.SentencePieceProcessor(model_proto=model), sentencepiece_codec.PieceCodec(model), random.Random(7)
    words = ["".join(rng.choices("eeeetttaaooinnsshrdlucmfwyéä.,1", k=rng.randint(1, 63))) for _ in range(3000)]
    for word, ids in zip(words, own.encode(words), strict=True):
        assert ids.tolist() == library.encode(word, add_bos=True, add_eos=True)
    assert not own.fits  # no word needed a search of its own


def test_any_ids_decode_as_in_the_library():
    import sentencepiece
    model = vocabulary("piece_bpe_32k.model")
    library, own, rng = sentencepiece.SentencePieceProcessor(model_proto=model), sentencepiece_codec.codec(model), random.Random(6)
    for _ in range(2000):  # half of them bytes, most of which form no character
        ids = [rng.randrange(rng.choice((259, 32000))) for _ in range(rng.randint(0, 6))]
        assert own.decode(np.array(ids, "<u4")) == library.decode(ids)


def test_counts_equal_the_library(docs, texts):
    from tokenizers import Tokenizer
    text = vocabulary("byte_bpe_50k.json").decode()
    library = Tokenizer.from_str(text)
    rows = {r.doc_id: r for r in token_counts.count_tokens(docs, text).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        assert rows[i].n_tokens == len(library.encode(t or "", add_special_tokens=False)), repr(t)
        assert rows[i].n_bytes == len((t or "").encode())


def test_frequent_pre_tokens_are_the_common_ones(spark):
    docs = spark.createDataFrame([("the cat the dog the end",)] * 50 + [("rare words once",)], "text string")
    assert token_counts.frequent_pre_tokens(docs, k=2)[0] == " the"


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert sentencepiece_codec.encode_texts(none, vocabulary("piece_bpe_32k.model")).count() == 0
    assert token_counts.count_tokens(none, vocabulary("byte_bpe_50k.json").decode()).count() == 0


def test_queries_cover_every_document(spark, odd):
    n = spark.read.parquet(f"{odd}/documents.parquet").count()
    assert queries.sentencepiece_round_trip(spark, odd).count() == n
    assert queries.document_token_counts(spark, odd).count() == n
