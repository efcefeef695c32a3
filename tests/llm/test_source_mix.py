from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickpath.llm.source_mix import mix_sources, source_rates


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows: source a holds nine tenths of them."""
    return spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x" * 10).alias("text"),
                                      F.when(F.col("id") % 10 < 9, "a").otherwise("b").alias("source"))


def test_meets_target_weights(docs):
    mixed = mix_sources(docs, source_rates(docs, {"a": 1, "b": 3}, epochs=2.0), copy_col="copy")
    n = Counter(r.source for r in mixed.collect())
    assert abs(n["a"] - 10_000) < 400 and abs(n["b"] - 30_000) < 700


def test_copies_follow_a_poisson_distribution(docs):
    rates = source_rates(docs, {"a": 9, "b": 1})
    drawn = Counter(Counter(r.doc_id for r in mix_sources(docs, rates).collect()).values())
    for copies, share in ((1, 0.3679), (2, 0.1839), (3, 0.0613)):
        assert abs(drawn[copies] / 20_000 - share) < 0.012


def test_large_rates_are_drawn_in_parts(spark):
    docs = spark.createDataFrame([(i, "t", "s") for i in range(40)], "doc_id long, text string, source string")
    rates = spark.createDataFrame([("s", 1800.0)], "source string, rate double")
    n = Counter(r.doc_id for r in mix_sources(docs, rates).select("doc_id").collect())
    assert len(n) == 40 and abs(sum(n.values()) / 40 - 1800) < 30 and min(n.values()) > 1550


def test_repeats_exactly_and_shuffles(docs):
    rates = source_rates(docs)
    first = [r.doc_id for r in mix_sources(docs, rates).collect()]
    assert sorted(first) == sorted(r.doc_id for r in mix_sources(docs, rates).collect())
    assert first != sorted(first)


def test_odd_rows(odd_docs, no_docs):
    mixed = mix_sources(odd_docs, source_rates(odd_docs, flatten=1.0, epochs=8.0))
    assert mixed.columns == odd_docs.columns and mixed.where("source is null").count() > 0
    assert mix_sources(odd_docs, source_rates(odd_docs, {})).count() == 0
    assert mix_sources(no_docs, source_rates(no_docs)).count() == 0


def test_rows_without_an_id_draw_apart(spark):
    docs = spark.range(1000).selectExpr("CAST(NULL AS LONG) AS doc_id", "CONCAT('text ', id) AS text", "'a' AS source")
    rates = spark.createDataFrame([("a", 1.0)], "source string, rate double")
    assert 850 < mix_sources(docs, rates).count() < 1150
