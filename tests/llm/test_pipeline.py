"""The whole pipeline on a small table and on odd rows."""

import corpus_pipeline


def test_stages_keep_columns(spark, odd_docs, no_docs, sf_small):
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            after = stage(spark, docs, sf_small)
            assert after.columns == docs.columns
            docs = spark.createDataFrame(after.collect(), docs.schema)
        assert corpus_pipeline.pack(spark, docs, sf_small).count() >= docs.count()


def test_run(spark, sf_small):
    assert corpus_pipeline.run(spark, sf_small).select("sequence_id").distinct().count() > 20
