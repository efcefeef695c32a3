"""Pack documents into as few fixed-length training sequences as possible.

A grouping genetic algorithm works on sequences, not on single documents:
crossover injects whole well-filled sequences of one solution into another,
dissolves the sequences that held the same pieces, and best-fits the displaced
pieces.  Pieces are dealt to blocks of a few thousand; every block evolves on
several islands at once, and after each era an island's best solution moves to the
next island.  What blocks leave in loose sequences is dealt anew until one block
holds it all.  Only lengths take part; texts and ids stay where they are.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.frames import read_table, stored
from clickpath.llm.token_ids import shared_definition, worker_encoder

BLOCK_PIECES = 4000
ISLANDS = 3
ERAS = 2
CROSSOVERS = 8
WELL_FILLED = 0.995


def best_fit(bins: list[list[int]], pieces: list[int], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Put each piece, in the order given, where it leaves the least room; open a new bin if none has room."""
    bins = [list(b) for b in bins]
    room = sorted((capacity - int(lengths[b].sum()), i) for i, b in enumerate(bins))
    for piece in pieces:
        size = int(lengths[piece])
        at = bisect_left(room, (size, -1))
        if at < len(room):
            left, i = room.pop(at)
        else:
            left, i = capacity, len(bins)
            bins.append([])
        bins[i].append(piece)
        insort(room, (left - size, i))
    return bins


def fitness(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer bins first; among equals, the one with fuller full bins leaves more room in one place."""
    return -len(bins), float(sum((lengths[b].sum() / capacity) ** 2 for b in bins))


def crossover(into: list[list[int]], donor: list[list[int]], lengths: np.ndarray, capacity: int, rng) -> list[list[int]]:
    """Inject a random half of the donor's well-filled bins, and best-fit what they displace."""
    full = [b for b in donor if lengths[b].sum() >= WELL_FILLED * capacity and rng.random() < 0.5]
    taken = {piece for b in full for piece in b}
    whole = [b for b in into if taken.isdisjoint(b)]
    displaced = [p for b in into if not taken.isdisjoint(b) for p in b if p not in taken]
    displaced.sort(key=lambda p: -lengths[p])
    return best_fit(full + whole, displaced, lengths, capacity)


def evolve(lengths: np.ndarray, population: list[list[list[int]]], capacity: int, rng) -> list[list[int]]:
    """The best solution after some crossovers, or as soon as one needs no bin more than the pieces fill."""
    least = -(-int(lengths.sum()) // capacity)
    rank = lambda bins: fitness(bins, lengths, capacity)
    while len(population) < 3 and not any(len(b) == least for b in population):
        noise = rng.uniform(0.9, 1.1, len(lengths)) if population else 1.0
        population.append(best_fit([], np.argsort(-lengths * noise, kind="stable").tolist(), lengths, capacity))
    population.sort(key=rank, reverse=True)
    for _ in range(CROSSOVERS):
        if len(population[0]) == least or len(population) < 2:
            break
        a, b = rng.permutation(len(population))[:2]
        population.append(crossover(population[a], population[b], lengths, capacity, rng))
        population = sorted(population, key=rank, reverse=True)[:4]
    return population[0]


def _to_bins(numbers: np.ndarray) -> list[list[int]]:
    order = np.argsort(numbers, kind="stable")
    return [x.tolist() for x in np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1)]


def _pack_blocks(items: DataFrame, blocks: int, capacity: int, seed: int) -> DataFrame:
    """One level: item, length, block, bin and the bin's fill, by the best island of each block."""
    dealt = (items.withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "item"), F.lit(blocks)))
             .groupBy("block").agg(F.array_sort(F.collect_list(F.struct("item", "length"))).alias("pieces"))
             .select("block", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                     F.col("pieces.item").alias("items"), F.col("pieces.length").alias("lengths"),
                     F.lit(None).cast("array<int>").alias("bins")))
    schema = "block long, island int, items array<long>, lengths array<int>, bins array<int>, n_bins int, fit double"

    def era(number: int):
        def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            lengths = np.asarray(rows["lengths"].iloc[0], np.int64)
            rng = np.random.default_rng([seed, int(key[0]), int(key[1]), number])
            best = evolve(lengths, [_to_bins(np.asarray(b)) for b in rows["bins"] if b is not None], capacity, rng)
            numbers = np.empty(len(lengths), np.int32)
            for i, b in enumerate(best):
                numbers[b] = i
            return pd.DataFrame({"block": [key[0]], "island": [key[1]], "items": [rows["items"].iloc[0]],
                                 "lengths": [rows["lengths"].iloc[0]], "bins": [numbers], "n_bins": [len(best)],
                                 "fit": [fitness(best, lengths, capacity)[1]]})
        return run

    state = dealt.groupBy("block", "island").applyInPandas(era(0), schema)
    for number in range(1, ERAS):
        stay_and_move = F.explode(F.array(F.col("island"), (F.col("island") + 1) % ISLANDS))
        state = (state.select("block", stay_and_move.alias("island"), "items", "lengths", "bins")
                 .groupBy("block", "island").applyInPandas(era(number), schema))
    best = state.groupBy("block").agg(F.max_by(F.struct("items", "lengths", "bins"),
                                               F.struct(-F.col("n_bins"), "fit", "island")).alias("best"))

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, items_, lengths, bins in batch.itertuples(index=False):
                lengths, bins = np.asarray(lengths, np.int64), np.asarray(bins)
                order = np.argsort(bins, kind="stable")
                before = np.cumsum(lengths[order]) - lengths[order]
                first = np.searchsorted(bins[order], bins[order])
                fill = np.bincount(bins, weights=lengths)
                yield pd.DataFrame({"item": np.asarray(items_)[order], "length": lengths[order], "block": block,
                                    "bin": bins[order], "offset": before - before[first], "fill": fill[bins[order]]})

    return best.select("block", "best.items", "best.lengths", "best.bins").mapInPandas(
        places, "item long, length int, block long, bin long, offset long, fill long")


def pack_lengths(items: DataFrame, capacity: int = 4096, seed: int = 5) -> DataFrame:
    """Place every item: item, sequence_id, offset.

    ``items`` has a distinct ``item`` (long) and a ``length`` (int, 1 to
    ``capacity``).  Offsets run gapless from 0 in each sequence.  An empty table
    gives no rows.
    """
    full = items.where(F.col("length") == capacity).select(
        "item", (-1 - F.col("item")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    parts, rest, level, kept = [full], items.where(F.col("length") < capacity), 0, None
    n, loose_sequences = rest.count(), None
    while n:
        blocks = -(-n // BLOCK_PIECES)
        number = F.lit(level << 56) + F.col("block") * (1 << 20) + F.col("bin")
        loose, opens = F.col("fill") < WELL_FILLED * capacity, F.col("offset") == 0
        placed = stored(_pack_blocks(rest, blocks, capacity, seed + level), "packing-level").withColumn("sequence_id", number)
        sequences, n_loose, n_loose_sequences = placed.agg(F.count_if(opens), F.count_if(loose), F.count_if(opens & loose)).first()
        if kept is not None and sequences >= loose_sequences:  # the new deal saves nothing
            parts.append(kept)
            break
        if blocks == 1:
            parts.append(placed)
            break
        parts.append(placed.where(~loose))
        kept, loose_sequences = placed.where(loose), n_loose_sequences
        rest, n, level = kept.select("item", "length"), n_loose, level + 1
    parts = [part.select("item", "sequence_id", "offset") for part in parts]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Encode, cut and pack every document.

    One row per piece: doc_id, piece (from 0), start (the document's ids before
    it), length, ids_crc32, ids (packed 32-bit; left out without ``with_ids``),
    sequence_id and offset.  Only a document of more than ``capacity`` ids, its
    end id included, is cut.  Defined cases: a null text is empty and packs as its
    end id; rows with equal or null ids are packed each on their own.
    """
    definition = shared_definition(docs.sparkSession, tokenizer_file)
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = [x + end for x in encoder.encode([t or "" for t in part.column(1).to_pylist()])]
                cut = [(doc, i // step, i // 4, x[i:i + step])
                       for doc, x in zip(part.column(0).to_pylist(), ids) for i in range(0, len(x), step)]
                doc, piece, start, data = zip(*cut)
                yield pa.record_batch([pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                                       pa.array(data, pa.binary())], names=["doc_id", "piece", "start", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    cut = rows.mapInArrow(pieces, "doc_id long, piece int, start long, ids binary").select(
        F.monotonically_increasing_id().alias("item"), "doc_id", "piece", "start",
        (F.length("ids") / 4).cast("int").alias("length"), F.crc32("ids").alias("ids_crc32"), *(["ids"] if with_ids else []))
    cut = stored(cut, "pieces")  # the item numbers must not change between uses
    return cut.join(pack_lengths(cut.select("item", "length"), capacity), "item").drop("item")


def packing_job(spark: SparkSession, base: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_table(spark, base, "documents"), tokenizer_file, with_ids=False)
    return packed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
                         "sequence_id", "offset")
