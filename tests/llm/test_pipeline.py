import os

import corpus_pipeline


def test_copies_that_share_four_fifths_are_dropped(spark):
    words = [f"w{k}" for k in range(126)]
    docs = spark.createDataFrame([(1, " ".join(words[:104])), (2, " ".join(words))], "doc_id long, text string")  # 100 of 122 shingles
    assert [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()] == [1]


def test_stages_pass_documents_on(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    encoded = corpus_pipeline.run(spark, small_dir)
    assert 0.5 * docs.count() < encoded.count() < docs.count()
    assert encoded.where("pieces.ids IS NULL").isEmpty()
    assert set(docs.columns) - {"text"} < set(encoded.columns)
