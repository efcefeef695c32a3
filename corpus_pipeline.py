"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and works on all that the stage before it
kept.  ``run`` writes every stage's result as Parquet in the cluster's shared
scratch folder and reads it back, so a failed stage starts again from files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.frames import read_table, stored
from clickpath.llm.line_dedup import dedup_lines
from clickpath.llm.packing import pack_documents
from clickpath.llm.similar_documents import similar_groups
from clickpath.llm.source_mix import mix_sources, source_rates
from clickpath.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    scored = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.where(F.col("score") < THRESHOLD).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document has; ``n_chars`` follows the text."""
    return dedup_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones; those without an id stay."""
    groups = similar_groups(docs.where("doc_id IS NOT NULL"), size=5, percent=80)
    later = groups.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that small sources gain and large ones give way."""
    return mix_sources(docs, source_rates(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document piece and its place in a training sequence."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
