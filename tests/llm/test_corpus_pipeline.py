"""The whole pipeline over the odd tables, and what each stage does to its documents."""

import sentencepiece

import corpus_pipeline
from cloudspend.llm import queries


def test_stages_hand_on_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.stored(stage(spark, docs, odd))
        assert after.columns == docs.columns and after.dtypes == docs.dtypes
        assert after.join(docs, "doc_id", "left_anti").isEmpty()
        assert after.count() == after.select("doc_id").distinct().count()
        docs = after
        counts.append(docs.count())
    quality, copies, personal, mixed = counts[1:]
    assert counts[0] > quality > copies == personal > mixed > 0.7 * copies
    library = sentencepiece.SentencePieceProcessor(model_proto=queries.vocabulary("piece_bpe_32k.model"))
    ids = {r.doc_id: r.token_ids for r in corpus_pipeline.STAGES[-1][1](spark, docs, odd).collect()}
    assert ids == {r.doc_id: library.encode(r.text or "", add_bos=True, add_eos=True) for r in docs.collect()}


def test_run_returns_token_ids(spark, sf):
    assert corpus_pipeline.run(spark, sf).columns == ["doc_id", "token_ids"]
