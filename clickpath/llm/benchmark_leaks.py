"""Find benchmark passages in documents, so that a model is not trained on its own test.

A window is a run of consecutive words of a benchmark item.  Finding which documents
contain one is a set join: windows and documents are sets of shingles (shorter word
runs), and a document must hold all shingles of a window.

1. One pass over the texts keeps the places of those shingles that the benchmark has.
   A bit filter, sized by the benchmark, settles that without a join.
2. Shingles are ordered by how often they occur in the whole collection.  As all of a
   window's shingles must be there, its rarest one is the only prefix token it needs.
3. Documents join the windows on that token alone.  The token's place in the window gives
   the one place where the window could start, which must leave room for all its words.
4. Only documents with such a place are read again, and the words there are compared
   with the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.frames import read_table, slices, stored
from clickpath.llm.word_hashes import NO_LETTER_OR_DIGIT, run_hashes, word_hashes

SHINGLE_WORDS = 5
#: The filter has 16 to 32 bits for each benchmark shingle, and 2**28 (32 MB) at most.  A benchmark with over
#: sixteen million shingles lets more places through to the join; none is lost.
LARGEST_FILTER_BITS = 28


def _words(text: str | None) -> np.ndarray:
    """Hashes of the words of ASCII letters, digits and all other characters beyond ASCII; A-Z count as a-z."""
    return word_hashes(text, lower=True, breaks=NO_LETTER_OR_DIGIT)


def _windows(items: DataFrame, window: int) -> DataFrame:
    """item, the window's length in words, two hashes of all its words, and its shingles' length and hashes in order."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for item, text in zip(batch.column("item").to_pylist(), batch.column("text").to_pylist()):
                words = _words(text)
                length = min(window, len(words))
                if length:
                    size = min(SHINGLE_WORDS, length)
                    shingles = np.lib.stride_tricks.sliding_window_view(run_hashes(words, size).view(np.int64), length - size + 1)
                    rows += [(item, length, a, b, size, s) for a, b, s in zip(
                        run_hashes(words, length).view(np.int64), run_hashes(words, length, 1).view(np.int64), shingles)]
            if rows:
                types = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64())]
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), types)],
                                      names=["item", "length", "h1", "h2", "size", "shingles"])

    return items.mapInArrow(cut, "item string, length int, h1 long, h2 long, size int, shingles array<long>")


def _bit_filter(shingles: DataFrame) -> np.ndarray:
    """A bit for the low digits of every shingle, as 64-bit words."""
    bits = min(LARGEST_FILTER_BITS, max(12, int(shingles.count()).bit_length() + 4))
    cell = F.col("shingle").bitwiseAND(F.lit((1 << bits) - 1))
    words = shingles.groupBy(F.shiftright(cell, 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(shingle & 63 AS int))")).alias("word")).toArrow()
    found = np.zeros(1 << (bits - 6), np.uint64)
    found[words["at"].to_numpy()] = words["word"].to_numpy().view(np.uint64)
    return found


def _places(rows: DataFrame, shared, sizes: list[int]) -> DataFrame:
    """Every row with its number of words, and the size, place and hash of its shingles that pass the filter."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        low = np.uint64(64 * len(bits) - 1)
        for batch in slices(batches):
            counts, ends, found = [], [0], []
            for text in batch.column("text").to_pylist():
                words, passed = _words(text), 0
                for size in sizes:
                    runs = run_hashes(words, size)
                    cell = runs & low
                    at = np.flatnonzero((bits[(cell >> np.uint64(6)).astype(np.int64)] >> (cell & np.uint64(63))) & np.uint64(1))
                    if len(at):
                        found.append((np.full(len(at), size, np.int32), at.astype(np.int32), runs[at].view(np.int64)))
                        passed += len(at)
                counts.append(len(words))
                ends.append(ends[-1] + passed)
            fields = [pa.array(np.concatenate(x)) for x in zip(*found)] if found else [pa.array([], t) for t in (pa.int32(), pa.int32(), pa.int64())]
            places = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ["size", "place", "shingle"]))
            yield pa.record_batch([batch.column("key"), batch.column("doc"), pa.array(counts, pa.int64()), places],
                                  names=["key", "doc", "n_words", "places"])

    return rows.mapInArrow(find, "key long, doc long, n_words long, places array<struct<size int, place int, shingle long>>")


def _verified(rows: DataFrame) -> DataFrame:
    """key, number of words hit, and the windows that are there, from texts with their possible windows."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hit, windows = [], []
            for text, claims in zip(batch.column("text").to_pylist(), batch.column("claims")):
                words, fields = _words(text), claims.values.flatten()
                start, length, h1, h2 = (x.to_numpy() for x in fields)
                edge, true = np.zeros(len(words) + 1, np.int64), np.zeros(len(start), bool)
                for n in np.unique(length):
                    some = np.flatnonzero((length == n) & (start + n <= len(words)))
                    a, b = (run_hashes(words, int(n), which).view(np.int64)[start[some]] for which in (0, 1))
                    some = some[(a == h1[some]) & (b == h2[some])]
                    true[some] = True
                    np.add.at(edge, start[some], 1)
                    np.add.at(edge, start[some] + n, -1)
                hit.append(int((np.cumsum(edge) > 0).sum()))
                windows.append([{"h1": a, "h2": b} for a, b in set(zip(h1[true].tolist(), h2[true].tolist()))])
            yield pa.record_batch([batch.column("key"), pa.array(hit, pa.int64()),
                                   pa.array(windows, pa.list_(pa.struct([("h1", pa.int64()), ("h2", pa.int64())])))],
                                  names=["key", "n_hit", "windows"])

    return rows.select("key", "text", "claims").mapInArrow(verify, "key long, n_hit long, windows array<struct<h1 long, h2 long>>")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """doc_id, n_words, n_hit and items for every document row.

    ``n_hit`` counts the document's words inside any occurrence of a benchmark window, which is
    ``window`` consecutive words of one item, or all words of a shorter item.  ``items`` lists the
    items that own those windows, as sorted strings.  Defined cases: a null text has no words; an
    item without words has no windows; an item without an id hits words but is not listed; rows
    that share an id are judged one by one.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).select(
        F.xxhash64("doc", "text").alias("key"), "doc", "text")
    owned = stored(_windows(benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")), window), "benchmark-windows")
    windows = owned.drop("item").distinct()
    tokens = stored(windows.select("length", "h1", "h2", "size", F.posexplode("shingles").alias("offset", "shingle")), "benchmark-shingles")
    shared = docs.sparkSession.sparkContext.broadcast(_bit_filter(tokens.select("shingle").distinct()))
    sizes = sorted(r["size"] for r in tokens.select("size").distinct().collect())  # SHINGLE_WORDS of them at most
    profile = stored(_places(rows, shared, sizes), "document-shingles")

    places = profile.where("size(places) > 0").select("key", "n_words", F.inline("places"))
    counts = places.groupBy("size", "shingle").agg(F.count("*").alias("n"))
    # A shingle that no document has is the rarest of all, and its window joins with nothing.
    rarest = stored(tokens.join(counts, ["size", "shingle"], "left").groupBy("length", "h1", "h2").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)), "offset", "size", "shingle")).alias("rarest")).select("length", "h1", "h2", "rarest.*"),
        "prefix-tokens")
    start = F.col("place") - F.col("offset")
    claims = (places.join(rarest, ["size", "shingle"]).where((start >= 0) & (start + F.col("length") <= F.col("n_words")))
              .groupBy("key").agg(F.collect_set(F.struct(start.alias("start"), "length", "h1", "h2")).alias("claims")))
    found = stored(_verified(rows.join(stored(claims, "possible-windows"), "key")).where("n_hit > 0").dropDuplicates(["key"]), "found-windows")
    owners = owned.where("item IS NOT NULL").select("h1", "h2", "item").distinct()
    items = (found.select("key", F.inline("windows")).join(owners, ["h1", "h2"]).groupBy("key")
             .agg(F.array_sort(F.collect_set("item")).alias("items")))
    return (profile.select("key", "doc", "n_words").join(found.select("key", "n_hit"), "key", "left").join(items, "key", "left")
            .select(F.col("doc").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def benchmark_leaks_job(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its words, those in ten-word benchmark windows, and the number and digest of the items they come from."""
    found = benchmark_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
