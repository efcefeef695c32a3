"""Toxicity and language models, on made-up words and on held-out documents."""

import os
import tracemalloc

import numpy as np

from clickpath.llm.language_id import CompressionClassifier, identify_languages, language_id_job, language_samples
from clickpath.llm.toxicity import BUCKETS, fit, fit_toxicity, score_toxicity, terms, toxicity_job


def test_learns_a_pair_that_single_words_do_not_show():
    """Made-up words: either marker alone is harmless, both together are not."""
    rng = np.random.default_rng(1)
    texts, labels = [], []
    for _ in range(3000):
        a, b = (rng.random(2) < 0.5).tolist()
        texts.append(" ".join([f"w{chr(97 + rng.integers(20))}", *["marka"] * a, *["markb"] * b]))
        labels.append(int(a and b))
    model = fit([terms(t) for t in texts], np.array(labels), epochs=25)
    score = dict(zip("ab_2", model.scores([terms(t) for t in ("marka", "markb", "", "marka markb")])))
    assert score["a"] < 0.3 and score["b"] < 0.3 and score["2"] > 0.7


def test_learns_words_that_matter_only_in_pairs():
    """Made-up words: exactly one of two markers is toxic, so neither is by itself linked with the label."""
    rng = np.random.default_rng(2)
    texts, labels = [], []
    for _ in range(4000):
        a, b = (rng.random(2) < 0.5).tolist()
        texts.append(" ".join([f"w{chr(97 + rng.integers(20))}", *["marka"] * a, *["othrb"] * b]))
        labels.append(int(a != b))
    model = fit([terms(t) for t in texts], np.array(labels), epochs=25)
    one, other, both, none = model.scores([terms(t) for t in ("marka", "othrb", "marka othrb", "wa")])
    assert min(one, other) > 0.7 and max(both, none) < 0.3


def test_fitting_does_not_copy_the_sample():
    """Made-up buckets: beside 160 MB of documents, fitting needs room for its tables only."""
    rng = np.random.default_rng(3)
    docs = [np.unique(rng.integers(0, BUCKETS, 2000, np.int32)) for _ in range(20_000)]
    tracemalloc.start()
    try:
        fit(docs, np.arange(20_000) % 2, epochs=1, min_surprise=9)
        assert tracemalloc.get_traced_memory()[1] < sum(d.nbytes for d in docs)
    finally:
        tracemalloc.stop()


def test_toxicity_on_held_out_documents(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    rows = toxicity_job(spark, base).join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").where("held_out").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert hits / sum(r.toxic for r in rows) > 0.8 and hits / sum(r.predicted for r in rows) > 0.9


def test_toxicity_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 1), (None, 1), (4, None), (6, 0)], "doc_id long, toxic int")
    scored = score_toxicity(odd_docs, fit_toxicity(odd_docs, labels))
    assert scored.where("score >= 0 and score <= 1").count() == odd_docs.count()
    model = fit_toxicity(no_docs, labels)
    assert score_toxicity(no_docs, model).count() == 0 and model.scores([terms(None)])[0] == 0.5


def test_language_on_held_out_documents(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    rows = language_id_job(spark, base).join(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang"), "doc_id") \
        .where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.96


def test_language_of_odd_rows(odd_docs, no_docs):
    samples = language_samples(odd_docs)
    found = {r.doc_id: r for r in identify_languages(odd_docs, samples).collect()}
    assert set(samples) == {"en", "de"} and found[3].lang_pred == found[4].lang_pred == found[5].lang_pred == "und"
    assert found[7].lang_pred in samples and all(0 <= r.score <= 1 for r in found.values())
    assert identify_languages(no_docs, language_samples(no_docs)).count() == 0


def test_narrow_margins_are_not_reliable():
    same = CompressionClassifier({"x": b"some words of text", "y": b"some words of text"})
    assert same.classify("some words")[1:] == (0.5, False)


def test_signs_are_no_letters():
    model = CompressionClassifier({"aa": b"one two three", "bb": b"uno dos tres"})
    assert [model.classify(t)[0] for t in ("½ ² Ⅷ", "12 %", "")] == ["und"] * 3 and model.classify("½ two")[0] != "und"


def test_samples_reach_beyond_the_start(spark):
    """Made-up texts whose second half is in other words."""
    docs = spark.createDataFrame([(i, "early " * 4000 + f"late{'x' * i} " * 4000, "aa") for i in range(40)], "doc_id long, text string, lang string")
    assert b"late" in language_samples(docs)["aa"]
