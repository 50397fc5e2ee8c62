"""The stages of the corpus pipeline, one after the other, on the odd tables."""

from texts import documents, prose

import corpus_pipeline


def test_stages_pass_documents_on(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    left = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd).checkpoint()
        assert docs.columns == list(corpus_pipeline.COLUMNS) and 0 < docs.count() <= left
        left = docs.count()
    done = corpus_pipeline.tokenise(spark, docs, odd)
    assert done.filter("exact").count() == left


def test_different_texts_of_an_id_stay(spark):
    rows = [(1, prose(1, 90)), (1, prose(2, 90)), (1, prose(2, 90)), (2, prose(3, 90))]
    left = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), "")
    assert sorted((r.doc_id, r.text) for r in left.collect()) == sorted(set(rows))
