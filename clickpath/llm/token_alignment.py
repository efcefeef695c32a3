"""Align the tokens of two tokenizers over the same text.

One tokenizer is byte-level BPE (A), the other a sentencepiece model (B).  Where a token
ends follows from the bytes that the vocabulary gives it.  Wherever both tokenizers end a
token at the same byte, a group of tokens closes; within it, tokens that share bytes are linked.

Neither tokenizer joins characters across a single space between two words, so a text
is cut there, and each distinct piece is aligned once per worker.

How well a link stands for the whole collection is judged by how many documents have it.
The most frequent pairs of ids make up nearly all links; a bounded number of them is sent
to all workers, and only links beyond those are joined with their counts.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clickpath.llm.frames import held, read_table, slices, stored
from clickpath.llm.token_ids import TokenEncoder, byte_level_alphabet, shared_definition

_CUT = re.compile(r"(?<=\S)(?= \S)")
_MEMO_PIECES = 120_000
_ALIGN_PIECES = 5_000
#: At most this many id pairs, 17 bytes each, are sent to all workers with their counts.
SHARED_PAIRS = 1_000_000


def aligned_groups(a_ids: list[int], a_ends: list[int], b_ids: list[int], b_ends: list[int]) -> tuple[list[str], list[int]]:
    """Each group as ``a1,a2|b1`` and every link as ``a << 32 | b``, for two covers of the same text."""
    if a_ends == b_ends:
        return [f"{a}|{b}" for a, b in zip(a_ids, b_ids)], [a << 32 | b for a, b in zip(a_ids, b_ids)]
    groups, links, i, j, n, a, b = [], [], 0, 0, len(a_ids), a_ids[0], b_ids[0]
    own, other = str(a), str(b)
    while True:
        links.append(a << 32 | b)
        a_end, b_end = a_ends[i], b_ends[j]
        if a_end == b_end:
            groups.append(own + "|" + other)
            i, j = i + 1, j + 1
            if i == n:
                return groups, links
            a, b = a_ids[i], b_ids[j]
            own, other = str(a), str(b)
        elif a_end < b_end:
            i += 1
            a = a_ids[i]
            own += f",{a}"
        else:
            j += 1
            b = b_ids[j]
            other += f",{b}"


class TokenAligner:
    """Aligns texts, remembering frequent pieces."""

    def __init__(self, definition: str, model: bytes):
        self.a, self.b = TokenEncoder(definition, _MEMO_PIECES), SentencePieceProcessor(model_proto=model)
        self.a.tokenizer.encode_special_tokens = True  # their strings in a text are plain text
        alphabet = byte_level_alphabet()
        self.a_bytes = {i: bytes(map(alphabet.get, token)) for token, i in self.a.tokenizer.get_vocab(with_added_tokens=False).items()
                        if all(c in alphabet for c in token)} | {i: t.content.encode() for i, t in self.a.tokenizer.get_added_tokens_decoder().items()}
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.memo: dict[str, tuple | None] = {}
        self.older: dict[str, tuple | None] = {}

    def _align(self, pieces: list[str]) -> list[tuple | None]:
        """n_a, n_b, n_groups, groups and links of each piece, which starts with a space; None if bytes are lost."""
        out = []
        for at in range(0, len(pieces), _ALIGN_PIECES):
            part = pieces[at:at + _ALIGN_PIECES]
            for text, a, b_ids in zip(part, self.a.encode(part), self.b.encode([p[1:] for p in part], num_threads=1), strict=True):
                a_ids, whole = memoryview(a).cast("I").tolist(), text.encode()
                a_tokens, b_tokens = [self.a_bytes[i] for i in a_ids], [self.b_bytes[i] for i in b_ids]
                if b"".join(a_tokens) != whole or b"".join(b_tokens) != whole:
                    out.append(None)
                    continue
                a_ends, b_ends = list(accumulate(map(len, a_tokens))), list(accumulate(map(len, b_tokens)))
                groups, links = aligned_groups(a_ids, a_ends, b_ids, b_ends)
                out.append((len(a_ids), len(b_ids), len(groups), ";".join(groups), array("q", links).tobytes()))
        return out

    def align(self, texts: list[str | None]) -> list[tuple]:
        """n_a, n_b, n_groups, groups and links of each text; zeros and nothing if it is empty or a tokenizer changes its bytes."""
        cut, memo = [_CUT.split(" " + t) if t else [] for t in texts], self.memo
        wanted = set().union(*cut).difference(memo)
        new = list(wanted.difference(self.older))
        memo.update((p, self.older[p]) for p in wanted.difference(new))
        memo.update(zip(new, self._align(new)))
        out = []
        for text, pieces in zip(texts, cut):
            found = [memo[p] for p in pieces]
            if None in found:
                found = self._align([" " + text])
            if not found or None in found:
                out.append((0, 0, 0, "", b""))
            else:
                a, b, n, groups, links = zip(*found)
                out.append((sum(a), sum(b), sum(n), ";".join(groups), b"".join(links)))
        if len(memo) > _MEMO_PIECES:  # a piece that is not met again until the next time goes
            self.memo, self.older = {}, memo
        return out


def align_tokens(docs: DataFrame, tokenizer_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, groups, pairs and times for every row.

    ``groups`` lists the aligned ids in the text's order, as ``a1,a2|b1;a3|b2,b3``.  ``pairs`` are the
    row's distinct links (A's id in the high half, B's in the low one) and ``times`` how often each
    occurs.  Both tokenizers see the text behind one space.  Defined cases: a text that is null or
    empty, or that a tokenizer does not give back byte for byte, has no tokens; ids may be null or repeat.
    """
    spark = docs.sparkSession
    definition = shared_definition(spark, tokenizer_file)
    with open(model_file, "rb") as f:  # such files have a few megabytes at any corpus size
        model = spark.sparkContext.broadcast(f.read())

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = held(("aligner", hash(definition.value), hash(model.value)), lambda: TokenAligner(definition.value, model.value))
        for batch in slices(batches, 200):
            found = aligner.align(batch.column(1).to_pylist())
            pairs = [np.unique(np.frombuffer(f[4], np.int64), return_counts=True) for f in found]
            numbers = [pa.array(x, pa.int64()) for x in zip(*[(*f[:3], len(f[4]) // 8) for f in found])]
            yield pa.record_batch([batch.column(0), *numbers, pa.array([f[3] for f in found], pa.string()),
                                   pa.array([p for p, _ in pairs], pa.list_(pa.int64())), pa.array([t for _, t in pairs], pa.list_(pa.int64()))],
                                  names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """pair, n (the documents that have it linked) and best (no other partner of A's id has more)."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.withColumn("best", F.col("n") == most)


def score_links(aligned: DataFrame, shared_pairs: int = SHARED_PAIRS) -> DataFrame:
    """``aligned`` (a stored table) with n_best and count_sum in place of its pairs.

    ``n_best`` counts a row's links whose pair is in the most documents of all pairs with that
    id of A, and ``count_sum`` adds up, over its links, how many documents have their pair.
    """
    spark = aligned.sparkSession
    counts = stored(pair_counts(aligned), "pair-counts")
    level, least, total = F.floor(F.log2("n")).cast("int"), 0, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):  # a row for each power of two
        total += row["count"]
        if total > shared_pairs:
            least = 2 ** (row["level"] + 1)
            break
    top = counts.where(F.col("n") >= least).toArrow().sort_by("pair")
    shared = spark.sparkContext.broadcast([top[c].to_numpy() for c in ("pair", "n", "best")])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        for batch in slices(batches):
            lists = batch.column("pairs")
            pairs, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
            owner = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            at = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            sums = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(sums[0], owner[found], times[found] * best[at[found]])
            np.add.at(sums[1], owner[found], times[found] * n[at[found]])
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner[~found], minlength=batch.num_rows))]).astype(np.int32)
            rest = pa.StructArray.from_arrays([pa.array(pairs[~found]), pa.array(times[~found])], ["pair", "times"])
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(sums[0]), pa.array(sums[1]), pa.ListArray.from_arrays(pa.array(ends), rest)],
                                  names=[*kept, "n_best", "count_sum", "rest"])

    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.select(kept).schema)
    scored = aligned.mapInArrow(score, f"{schema}, n_best long, count_sum long, rest array<struct<pair long, times long>>")
    if not least:
        return scored.drop("rest")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored-links")
    more = (scored.select("row", F.inline("rest")).join(counts.where(F.col("n") < least), "pair").groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum")))
    added = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return scored.join(more, "row", "left").select(*kept, added("n_best", "more_best"), added("count_sum", "more_sum"))


def token_alignment_job(spark: SparkSession, base: str, tokenizer_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """Per document: tokens of both tokenizers, groups, links, how many of them are the usual ones, and the digest of the groups."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    aligned = align_tokens(read_table(spark, base, "documents"), tokenizer_file or os.path.join(folder, "byte_bpe_50k.json"),
                           model_file or os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return score_links(stored(aligned.withColumn("groups", digest), "aligned-tokens")).withColumnRenamed("groups", "groups_sha256")
