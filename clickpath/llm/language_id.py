"""Language identification by compression.

A text compresses best against text of its own language.  Each language has a
zstandard dictionary of raw text; a document gets the language whose dictionary
makes it smallest.  Long texts are compressed in pieces, or they would soon lean on
their own past instead of the dictionary.  When the runner-up is nearly as small, the result is marked
as not reliable.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import exp

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.llm.frames import fold, read_table, slices

#: Texts and bytes per language that a dictionary is made from at most.
MAX_TEXTS = 200
MAX_BYTES = 200_000
#: Share of its size by which the best language must beat the next to be reliable.
MIN_MARGIN = 0.02
UNKNOWN = "und"
PIECE_BYTES = 1000
_OTHERS = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """The text's words in lower case; marks and digits, which no language owns, become single spaces."""
    return _OTHERS.sub(" ", text.lower()).encode("utf-8", "replace")


class CompressionClassifier:
    """Holds one raw-content dictionary per language."""

    def __init__(self, samples: dict[str, bytes], level: int = 3):
        self.languages = sorted(samples)
        self.compressors = []
        for language in self.languages:
            content = zstandard.ZstdCompressionDict(samples[language], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=content, level=level, write_content_size=False,
                                                             write_dict_id=False))

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the margin is wide enough.

        ``und`` with score 0 stands for a null text, a text without a letter, and
        for any text when no language was learned.
        """
        data = letters(text or "")
        if not data.strip() or not self.languages or not any(map(str.isalpha, text)):  # signs like ½ are words, but no letters
            return UNKNOWN, 0.0, False
        pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        sizes = sorted((sum(len(c.compress(p)) for p in pieces), name) for c, name in zip(self.compressors, self.languages))
        if len(sizes) == 1:
            return sizes[0][1], 1.0, True
        margin = (sizes[1][0] - sizes[0][0]) / sizes[1][0]
        return sizes[0][1], 1 / (1 + exp(-margin / MIN_MARGIN)), margin >= MIN_MARGIN


def language_samples(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                     max_texts: int = MAX_TEXTS, max_bytes: int = MAX_BYTES) -> dict[str, bytes]:
    """Raw text of each language from a bounded sample of its documents, picked by a hash of their id.

    A text longer than its share gives a stretch of it, which may lie anywhere in the text.
    Rows with a null or empty text or language are left out.
    """
    known = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("place"))
    picked = known.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("place", "text"))) \
        .where(F.col("n") <= max_texts)
    share = max_bytes // max_texts * 4
    samples: dict[str, list[bytes]] = {}
    start = F.pmod(F.xxhash64("text"), F.greatest(F.lit(1), F.length("text") - share)) + 1
    for row in picked.select("lang", F.substring("text", start.cast("int"), F.lit(share)).alias("text")).orderBy("lang", "n").collect():
        samples.setdefault(row["lang"], []).append(letters(row["text"]))
    return {lang: b"\n".join(texts)[-max_bytes:] for lang, texts in samples.items()}


def identify_languages(docs: DataFrame, samples: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, lang_pred, score and reliable for the whole text of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = CompressionClassifier(shared.value)
        for batch in slices(batches):
            found = [classifier.classify(t) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0).cast(pa.int64()), pa.array([f[0] for f in found], pa.string()),
                                   pa.array([f[1] for f in found], pa.float64()), pa.array([f[2] for f in found], pa.bool_())],
                                  names=["doc_id", "lang_pred", "score", "reliable"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        classify, "doc_id long, lang_pred string, score double, reliable boolean")


def language_id_job(spark: SparkSession, base: str) -> DataFrame:
    """Every document's language, learned without the held-out fifth."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    samples = language_samples(docs.where(fold("doc_id", 5) != 0))
    found = identify_languages(docs, samples)
    return found.select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
                        "lang_pred", "score", "reliable")
