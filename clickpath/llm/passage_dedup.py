"""Remove passages that already occur in an earlier document.

A window is a fixed number of consecutive words.  Grouping every window of a
corpus would shuffle it many times over, so a count-min sketch comes first.  A
window is counted by its anchor, the smallest hash among the half-length word runs
inside it: equal windows have equal anchors, and neighbours mostly share theirs.
Each partition sketches its documents' anchors, the sketches are added up, and a
cell's total is never below the number of documents with a window.  Only windows
whose cells all reach two are then grouped exactly, so none that repeats is lost.
The sketch has one size at any corpus size; a fuller one lets more windows through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.frames import join_groups, read_table, slices
from clickpath.llm.word_hashes import run_hashes, word_hashes, words_of

#: Cells of each of the sketch's two rows; what is sent to all workers is a bit for each.
CELL_BITS = 26
STRIPES = 64


def version_of(text: str | None) -> int:
    """A 31-bit hash of the text."""
    return xxhash.xxh32_intdigest((text or "").encode("utf-8", "replace")) >> 1


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    reach, part = 1, values
    while reach * 2 <= width:
        part, reach = np.minimum(part[:-reach], part[reach:]), reach * 2
    return part if reach == width else np.minimum(part[:len(values) - width + 1], part[width - reach:])


def anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window its anchor, a value that depends on the window's words alone."""
    if len(hashes) < window:
        return np.empty(0, np.uint64)
    half = (window + 1) // 2
    return sliding_min(run_hashes(hashes, half), window - half + 1)


def cells(anchor: np.ndarray, cell_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor's cell in either row of the sketch."""
    mask = np.uint64((1 << cell_bits) - 1)
    return (anchor & mask).astype(np.uint32), ((anchor >> np.uint64(32)) & mask).astype(np.uint32)


def repeated_cells(docs: DataFrame, window: int, cell_bits: int) -> np.ndarray:
    """A bit for every cell of the merged sketch, by row: is its count 2 or more?"""
    width = (1 << cell_bits) // STRIPES

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: tuple[list, list] = ([], [])
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                found = np.unique(anchors(word_hashes(text), window))
                for row, cell in zip(rows, cells(found, cell_bits)):
                    row.append(cell)
        for number, row in enumerate(rows):
            if row:
                cell, count = np.unique(np.concatenate(row), return_counts=True)
                ends = np.searchsorted(cell, np.arange(1, STRIPES + 1, dtype=np.uint64) * width)
                once = [cell[a:b] for a, b in zip(np.concatenate([[0], ends[:-1]]), ends)]
                many = [(count[a:b] > 1) for a, b in zip(np.concatenate([[0], ends[:-1]]), ends)]
                yield pa.record_batch([pa.array(np.arange(STRIPES, dtype=np.int32) + number * STRIPES),
                                       pa.array([x.tobytes() for x in once], pa.binary()),
                                       pa.array([np.packbits(x).tobytes() for x in many], pa.binary())],
                                      names=["stripe", "cells", "many"])

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(width, np.uint8)  # saturates at 2, which is all that is asked
        for cell, many in zip(rows["cells"], rows["many"]):
            at = np.frombuffer(cell, np.uint32) % width
            more = np.unpackbits(np.frombuffer(many, np.uint8), count=len(at)) + np.uint8(1)
            total[at] = np.minimum(total[at] + more, 2)
        return pd.DataFrame({"stripe": [key[0]], "repeated": [np.packbits(total == 2).tobytes()]})

    parts = docs.select("text").mapInArrow(sketch, "stripe int, cells binary, many binary")
    merged = parts.groupBy("stripe").applyInPandas(merge, "stripe int, repeated binary").toArrow()
    bits = np.zeros((2 * STRIPES, width // 8), np.uint8)
    for stripe, repeated in zip(merged.column("stripe").to_pylist(), merged.column("repeated").to_pylist()):
        bits[stripe] = np.frombuffer(repeated, np.uint8)
    return bits.reshape(2, -1)


def _is_set(bits: np.ndarray, cell: np.ndarray) -> np.ndarray:
    return (bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1


def repeated_windows(docs: DataFrame, window: int = 50, cell_bits: int = CELL_BITS) -> DataFrame:
    """doc and place of every window whose words also start in a document with a smaller id.

    ``docs`` has ``doc`` (long) and ``text``.  The place's low 32 bits are the
    window's first word; the rest is a hash of the text, which tells rows with one id apart.
    """
    shared = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, window, cell_bits))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for part in slices(batches):
            found = []
            for doc, text in zip(part.column("doc").to_pylist(), part.column("text").to_pylist()):
                hashes = word_hashes(text)
                first, second = cells(anchors(hashes, window), cell_bits)
                pos = np.flatnonzero(_is_set(bits[0], first) & _is_set(bits[1], second))
                if len(pos):
                    keys = run_hashes(hashes, window)[pos].view(np.int64), run_hashes(hashes, window, 1)[pos].astype(np.uint32).view(np.int32)
                    found.append((np.full(len(pos), doc), pos + (version_of(text) << 32), *keys))
            if found:
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*found)], names=["doc", "place", "h1", "h2"])

    windows = docs.where(F.col("doc").isNotNull()).select("doc", "text").mapInArrow(candidates, "doc long, place long, h1 long, h2 int")
    first = windows.groupBy("h1", "h2").agg(F.min("doc").alias("first"))
    return join_groups(windows, first, ["h1", "h2"]).where(F.col("doc") > F.col("first")).select("doc", "place")


def covered(positions: np.ndarray, n_words: int, window: int) -> np.ndarray:
    """Which words lie in a window that starts at one of the positions."""
    edge = np.zeros(n_words + 1, np.int64)
    np.add.at(edge, positions, 1)
    np.add.at(edge, np.minimum(positions + window, n_words), -1)
    return np.cumsum(edge[:-1]) > 0


def dedup_passages(docs: DataFrame, window: int = 50, cell_bits: int = CELL_BITS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """doc_id, text without repeated passages, n_words and n_removed, for every row.

    Kept words are joined by one space.  Windows are judged on the input, not on
    what is left.  Defined cases: a null text has no words and becomes empty; a
    row with a null id keeps all words; rows that share an id never repeat each
    other, and each loses what an earlier id has.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    starts = (repeated_windows(rows, window, cell_bits).groupBy("doc").agg(F.collect_set("place").alias("places")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept, totals, removed = [], [], []
            for text, places in zip(batch.column("text").to_pylist(), batch.column("places")):
                words = words_of(text)
                if places.is_valid:
                    at = places.values.to_numpy()
                    gone = covered((at & 0xFFFFFFFF)[at >> 32 == version_of(text)], len(words), window)
                    kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g]).decode())
                    removed.append(int(gone.sum()))
                else:
                    kept.append(b" ".join(words).decode())
                    removed.append(0)
                totals.append(len(words))
            yield pa.record_batch([batch.column("doc"), pa.array(kept, pa.string()), pa.array(totals, pa.int64()),
                                   pa.array(removed, pa.int64())], names=["doc_id", "text", "n_words", "n_removed"])

    return rows.join(starts, "doc", "left").select("doc", "text", "places").mapInArrow(
        cut, "doc_id long, text string, n_words long, n_removed long")


def passage_dedup_job(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its words, how many lie in repeated 50-word passages, and the digest of the rest."""
    kept = dedup_passages(read_table(spark, base, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
