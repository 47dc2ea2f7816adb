"""Stages of the corpus pipeline on documents without an id."""

import corpus_pipeline as stages


def test_documents_without_an_id_are_judged_too(spark, tmp_path):
    text = lambda start: " ".join(f"w{k}" for k in range(start, start + 40))
    docs = spark.createDataFrame([(1, text(0)), (None, text(0)), (None, text(100)), (None, text(100)), (None, text(200)), (None, None), (None, "")],
                                 "doc_id long, text string")
    spark.createDataFrame([(1, text(200))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = lambda stage: sorted(((r.doc_id or 0, r.text or "") for r in stage(spark, docs, str(tmp_path)).collect()))
    assert kept(stages.distinct_documents) == [(0, ""), (0, ""), (0, text(100)), (0, text(200)), (1, text(0))]
    assert kept(stages.unseen_by_benchmarks) == [(0, ""), (0, ""), (0, text(0)), (0, text(100)), (0, text(100)), (1, text(0))]
    # The only label says poor quality, so every document is.
    assert kept(stages.good_quality) == []
