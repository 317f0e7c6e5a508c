"""The whole pipeline on the small sample tables and on tables with NULLs and repeated rows."""

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stages_hand_on_documents(spark, name, tmp_path):
    location = os.path.join(os.environ["TEST_DATA_DIR"], name)
    docs = spark.read.parquet(f"{location}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, location).write.parquet(str(tmp_path / str(k)))
        docs = spark.read.parquet(str(tmp_path / str(k)))
        sizes.append(docs.count())
        assert docs.columns[:len(columns)] == columns
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] < sizes[4] == sizes[5]
    assert docs.columns == [*columns, "pieces"]


def test_documents_drawn_again_are_cut_anew(spark):
    text = "Several segmentations of one regularised document. " * 20
    docs = spark.createDataFrame([(k, text, "a" if k else "b") for k in range(40)], "doc_id long, text string, source string")
    docs = docs.withColumn("draw", docs.doc_id)
    drawn = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert len(drawn) > len({r.doc_id for r in drawn})
    encoded = corpus_pipeline.encode_pieces(spark, spark.createDataFrame(drawn), "").collect()
    assert len({tuple(r.pieces) for r in encoded}) == len(drawn)
    assert all(r.draw == r.doc_id for r in encoded)
