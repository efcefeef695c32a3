"""Toxicity scores from a factorization machine over hashed words.

Besides a weight for each word, the machine learns a short vector for it; the
inner product of two words' vectors weighs the pair.  So an insult counts for more
beside a mention of a group, which a sum of single weights cannot express.
The model is fitted on a bounded sample of labelled documents and then scores the
whole text of every document where it lies.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.frames import fold, free_held, held, read_table, slices

BUCKETS = 1 << 18
#: Labelled documents the model is fitted on at most.
MAX_FIT_ROWS = 20_000
#: A document whose score reaches this is called toxic.
THRESHOLD = 0.3
_WORD = re.compile(r"[^\W\d_]+")


class _Buckets(dict):
    """Hash buckets of each word and of its first 4 and 5 letters, remembered for the words met.

    The beginnings stand for inflected forms, which are each too rare to learn.
    """

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= 100_000:
            self.clear()
        forms = {word, *(f"{word[:n]}-" for n in (4, 5) if len(word) > n)}
        self[word] = buckets = tuple(zlib.crc32(f.encode("utf-8", "replace")) % BUCKETS for f in forms)
        return buckets


def terms(text: str | None) -> np.ndarray:
    """The distinct hash buckets of a text's words, lower-cased; none for a null or empty text."""
    words = set(_WORD.findall((text or "").lower()))
    return np.array(sorted(set().union(*map(held("word buckets", _Buckets).__getitem__, words))), np.int32)


def _bucket_sums(docs: list[np.ndarray], values: np.ndarray) -> np.ndarray:
    """For each bucket, the sum of the values of the documents that hold it; their buckets are never all copied at once."""
    total = np.zeros(BUCKETS)
    for at in range(0, len(docs), 1000):
        part = docs[at:at + 1000]
        total += np.bincount(np.concatenate(part), weights=np.repeat(values[at:at + 1000], [len(d) for d in part]), minlength=BUCKETS)
    return total


def _by_row(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of rows; an empty run sums to 0."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[ends] - total[np.concatenate([[0], ends[:-1]])]


@dataclass
class FactorizationMachine:
    """bias, weight of each bucket, and the factors whose inner products weigh pairs."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, docs: list[np.ndarray]) -> np.ndarray:
        """The probability of label 1 for each document's buckets."""
        if not docs:
            return np.empty(0)
        flat, ends = np.concatenate(docs).astype(np.int64), np.cumsum([len(d) for d in docs])
        v = self.factors[flat]
        pairs = (_by_row(v, ends) ** 2 - _by_row(v * v, ends)).sum(axis=1) / 2
        raw = self.bias + _by_row(self.weights[flat], ends) + pairs
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def paired_terms(docs: list[np.ndarray], labels: np.ndarray, max_terms: int = 1024, min_docs: int = 30,
                 min_surprise: float = 6.0) -> np.ndarray:
    """Buckets that matter for the label in pairs, looked for among the ``max_terms`` most frequent ones.

    In the documents that hold both buckets of such a pair, the share of label 1 is
    far from what the shares of either add up to.
    """
    count = _bucket_sums(docs, np.ones(len(docs)))
    common = np.argsort(-count, kind="stable")[:max_terms]
    common = common[count[common] >= min_docs]
    column = np.full(BUCKETS, -1)
    column[common] = np.arange(len(common))
    both, hits = np.zeros((2, len(common), len(common)))
    for at in range(0, len(docs), 1000):
        part = docs[at:at + 1000]
        rows, columns = np.repeat(np.arange(len(part)), [len(d) for d in part]), column[np.concatenate(part)]
        held = np.zeros((len(part), len(common)), np.float32)
        held[rows[columns >= 0], columns[columns >= 0]] = 1
        both += held.T @ held
        positive = held[labels[at:at + 1000] == 1]
        hits += positive.T @ positive
    share, shares = labels.mean(), np.diag(hits) / np.diag(both)
    expected = both * np.clip(shares[:, None] + shares - share, 0, 1)
    surprise = np.abs(hits - expected) / np.sqrt(np.maximum(both, 1) * share * (1 - share))
    np.fill_diagonal(surprise, 0)
    return common[((surprise >= min_surprise) & (both >= min_docs)).any(axis=1)]


def fit(docs: list[np.ndarray], labels: np.ndarray, n_factors: int = 4, epochs: int = 8, rate: float = 0.2,
        decay: float = 3e-4, min_surprise: float = 4.0, seed: int = 3) -> FactorizationMachine:
    """Fit by AdaGrad on the logistic loss.

    Only buckets in 3 documents or more, whose share of label 1 lies at least
    ``min_surprise`` standard deviations from the average, take part, and those that
    matter in pairs (see ``paired_terms``): thousands of words without meaning for
    the label would together drown the few that have it.

    Without documents, or with one label only, the model gives that label's share.
    """
    rng, labels = np.random.default_rng(seed), np.asarray(labels, np.float64)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = FactorizationMachine(float(np.log(share / (1 - share))), np.zeros(BUCKETS, np.float32),
                                 np.zeros((BUCKETS, n_factors), np.float32))
    if len(set(labels.tolist())) < 2:
        return model
    count, hits = _bucket_sums(docs, np.ones(len(docs))), _bucket_sums(docs, labels)
    seen = (count >= 3) & (np.abs(hits - count * share) >= min_surprise * np.sqrt(count * share * (1 - share)))
    seen[paired_terms(docs, labels)] = True
    docs = [d[seen[d]] for d in docs]
    model.factors[seen] = rng.normal(0, 0.01, (int(seen.sum()), n_factors))
    squares, factor_squares, bias_square = np.full(BUCKETS, 1e-6), np.full((BUCKETS, n_factors), 1e-6), 1e-6
    for _ in range(epochs):
        order = rng.permutation(len(docs))
        for at in range(0, len(order), 128):
            rows = order[at:at + 128]
            batch = [docs[i] for i in rows]
            error = model.scores(batch) - labels[rows]
            lengths = [len(d) for d in batch]
            flat = np.concatenate(batch).astype(np.int64)
            if not len(flat):
                continue
            each = np.repeat(error, lengths)
            v = model.factors[flat]
            sums = np.repeat(_by_row(v, np.cumsum(lengths)), lengths, axis=0)
            used, where = np.unique(flat, return_inverse=True)
            slope = np.bincount(where, weights=each) / len(rows) + decay * model.weights[used]
            slopes = np.stack([np.bincount(where, weights=g) for g in (each[:, None] * (sums - v)).T], axis=1) / len(rows)
            slopes += decay * model.factors[used]
            squares[used] += slope ** 2
            factor_squares[used] += slopes ** 2
            model.weights[used] -= rate * slope / np.sqrt(squares[used])
            model.factors[used] -= rate * 0.2 * slopes / np.sqrt(factor_squares[used])
            bias_square += error.mean() ** 2
            model.bias -= rate * error.mean() / np.sqrt(bias_square)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_FIT_ROWS, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic") -> FactorizationMachine:
    """Fit on at most ``max_rows`` labelled documents, picked by a hash of their id.

    Rows with a null id or label are left out; of repeated labels the largest holds.
    """
    known = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
             .groupBy(F.col(id_col).alias("doc")).agg(F.max(label_col).alias("label"))
             .orderBy(F.xxhash64("doc"), "doc").limit(max_rows))
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).join(F.broadcast(known), "doc")

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_held()
        for batch in slices(batches):
            found = [terms(t) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([pa.array([f.tobytes() for f in found], pa.binary()), batch.column("label").cast(pa.int32())],
                                  names=["terms", "label"])

    sample = texts.mapInArrow(buckets, "terms binary, label int").toArrow().sort_by([("terms", "ascending"), ("label", "ascending")])
    return fit([np.frombuffer(t.as_buffer(), np.int32) for t in sample.column("terms")], sample.column("label").to_numpy())


def score_toxicity(docs: DataFrame, model: FactorizationMachine, score_col: str = "score", text_col: str = "text") -> DataFrame:
    """``docs`` with a score from 0 to 1 in ``score_col`` (which replaces a column of that name).

    A null or empty text gets the score of a text without any known word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd
        parts = [shared.value.scores([terms(t) for t in texts[i:i + 500]]) for i in range(0, len(texts), 500)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return docs.withColumn(score_col, score(F.col(text_col)))


def toxicity_job(spark: SparkSession, base: str) -> DataFrame:
    """Score every document by a model that has seen no label of the held-out quarter."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs, labels.where(fold("doc_id", 4) != 2))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
