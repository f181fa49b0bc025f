"""The whole pipeline on real and on odd rows."""

import corpus_pipeline


def test_stages_keep_columns(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, function in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage(function(spark, docs, data_root), "test")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] > counts[3] > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_root)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_odd_rows(spark, scratch):
    # Made-up rows without values.
    rows = [(None, None, None, None, None), (1, "", "en", "a", 0), (2, "w " * 3, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
