import os

import corpus_pipeline


def test_stages_work_on_what_is_left(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(os.path.join(base, "documents.parquet"))
    seen = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, base)
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), kept.schema)
        seen.append(docs.count())
    assert 1000 > seen[0] == seen[1] > seen[2] > 700


def test_odd_rows_and_no_rows_pass_every_stage(spark, data_dir, odd_docs, no_docs):
    base = os.path.join(data_dir, "sf0.001")
    for docs in (odd_docs.select("doc_id", "text", "lang", "source", "n_chars"), no_docs.select("doc_id", "text", "lang", "source", "n_chars")):
        for name, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, base)
            docs.collect()
