"""Remove lines that many documents share, keeping each in one place.

Navigation bars, disclaimers and boilerplate repeat across pages.  Every line is
reduced to a key (outer white space stripped, A-Z lower-cased) and hashed; keys
found in several documents lose their lines everywhere but in the document with
the smallest id.  Only hashes and positions are exploded and shuffled by key;
texts move once, to meet the positions their document loses.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.frames import join_groups, read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"


def _line_key(line):
    stripped = F.btrim(line, F.lit(WHITE_SPACE))
    return F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_key_chars: int = 10,
                min_docs: int = 2, report_col: str | None = None) -> DataFrame:
    """``docs`` with repeated lines removed from ``text_col``; all rows and columns stay.

    A line is dropped when its key has at least ``min_key_chars`` code points,
    occurs in at least ``min_docs`` documents, and this document's id is not the
    smallest among them.  ``report_col`` adds a struct (n_lines, n_dropped).

    Defined cases: a null text stays null and counts as one empty line.  Rows
    with a null id keep all lines and do not count as documents.  Rows that share
    an id are one document.  A document whose lines all go keeps an empty text.
    """
    others = [c for c in docs.columns if c != text_col]
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1)
    version = F.xxhash64(F.col(text_col))

    keys = (docs.select(F.col(id_col).alias("doc"), version.alias("version"), F.posexplode(lines).alias("pos", "line"))
            .select("doc", "version", "pos", _line_key(F.col("line")).alias("key"))
            .where(F.col("doc").isNotNull() & (F.char_length("key") >= min_key_chars))
            .select("doc", "version", "pos", F.xxhash64("key").alias("h1"),
                    F.xxhash64(F.lit("second"), "key").alias("h2")))
    repeated = (keys.groupBy("h1", "h2").agg(F.count_distinct("doc").alias("n_docs"), F.min("doc").alias("keeper"))
                .where(F.col("n_docs") >= min_docs).drop("n_docs"))
    dropped = (join_groups(keys, repeated, ["h1", "h2"]).where(F.col("doc") > F.col("keeper"))
               .groupBy("doc", "version").agg(F.collect_set("pos").alias("gone")))

    whole = docs.select(F.struct(*[F.col(c) for c in others]).alias("row"), F.col(id_col).alias("doc"),
                        version.alias("version"), F.col(text_col).isNull().alias("no_text"), lines.alias("lines"))
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone"),
                       lambda i: F.get(F.col("lines"), i))
    text = F.when(F.col("no_text"), F.lit(None)).otherwise(
        F.array_join(F.when(F.col("gone").isNull(), F.col("lines")).otherwise(kept), "\n"))
    columns = [text.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns]
    if report_col:
        n_dropped = F.coalesce(F.size("gone"), F.lit(0))
        columns.append(F.struct(F.size("lines").cast("long").alias("n_lines"),
                                F.when(F.col("gone").isNull(), 0).otherwise(n_dropped).cast("long").alias("n_dropped"))
                       .alias(report_col))
    return whole.join(dropped, ["doc", "version"], "left").select(*columns)


def line_dedup_job(spark: SparkSession, base: str) -> DataFrame:
    """Per document: lines before dropping, lines dropped, and the digest of the text that stays."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return dedup_lines(docs, report_col="lines").select(
        "doc_id", "lines.n_lines", "lines.n_dropped",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
