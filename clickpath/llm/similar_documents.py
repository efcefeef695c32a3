"""Group documents whose sets of word n-grams have a Jaccard similarity over a threshold.

One minus the similarity is a metric, and the join works by distances to pivots:

1. Equal sets collapse into one, known by a fingerprint.
2. Unrelated texts are all at distance 1 from each other, so pivots cannot part
   them.  A region therefore begins as the sets that share one n-gram of their
   prefix.  A set's n-grams are ordered from rare to frequent by a sketch of the whole
   collection, and two similar sets must share one among the first few; the order
   keeps passages that thousands of documents share out of the prefixes.
3. Every region measures its sets against pivots.  A set within the threshold is
   linked to its pivot, and one link is as good as all for the groups asked for.
4. A region whose sets are not yet all in one group is joined again without those
   pivots.  By the triangle inequality, only sets whose distances to the last pivot
   differ by no more than the threshold distance can be similar.  Small regions
   compare all pairs that pass; large ones go on with new pivots.

A pair is compared in full only if it passes bounds that no similar pair fails: on
sizes, on the places of the shared n-gram, and on bit sketches of both sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.frames import free_held, join_groups, read_table, slices, stored
from clickpath.llm.word_hashes import run_hashes, word_hashes

ORDER_CELLS = 1 << 22
STRIPES = 64
SKETCH_WORDS = 8
#: Regions up to this size compare their pairs directly.  A larger one first measures against its centre, then
#: against this many pivots, and eight times as many in each further round.
SMALL_REGION = 64
PIVOTS = 64


def ngram_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct n-grams of a text's words, A-Z lower-cased.

    A text with fewer words counts as one n-gram, and one without words has none.
    """
    hashes = word_hashes(text, lower=True)
    return np.unique(run_hashes(hashes, min(size, len(hashes)))) if len(hashes) else hashes


def fingerprint(ngrams: np.ndarray) -> int:
    """A 64-bit name for a set."""
    return xxhash.xxh3_64_intdigest(ngrams.tobytes()) - (1 << 63)


def bit_sketch(ngrams: np.ndarray) -> np.ndarray:
    """Parities of the n-grams in each of 512 cells; two sets differ in at least as many n-grams as bits."""
    cells = np.bincount((ngrams >> np.uint64(8)).astype(np.int64) % (64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS)
    return np.packbits((cells & 1).astype(np.uint8)).view(np.int64)


def _profile(docs: DataFrame, size: int) -> DataFrame:
    """A row per document (doc, n, key, bits) and, in the same pass, each partition's counts of n-grams by cell."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_held()
        cells, names = np.zeros(ORDER_CELLS, np.uint32), ["doc", "n", "key", "bits", "stripe", "counts"]
        for batch in slices(batches):
            sets = [ngram_set(t, size) for t in batch.column("text").to_pylist()]
            np.add.at(cells, (np.concatenate(sets) % np.uint64(ORDER_CELLS)).astype(np.int64), 1)
            columns = [pa.array([len(s) for s in sets], pa.int32()), pa.array([fingerprint(s) for s in sets], pa.int64()),
                       pa.array([bit_sketch(s) for s in sets], pa.list_(pa.int64())), pa.nulls(len(sets), pa.int32()),
                       pa.nulls(len(sets), pa.binary())]
            yield pa.record_batch([batch.column("doc"), *columns], names=names)
        pack = zstandard.ZstdCompressor(level=1)
        counts = [pack.compress(c.tobytes()) for c in np.split(cells, STRIPES)]
        empty = [pa.nulls(STRIPES, t) for t in (pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64()))]
        yield pa.record_batch([*empty, pa.array(np.arange(STRIPES, dtype=np.int32)), pa.array(counts, pa.binary())], names=names)

    return docs.mapInArrow(profile, "doc long, n int, key long, bits array<long>, stripe int, counts binary")


def _frequency_levels(profile: DataFrame) -> np.ndarray:
    """For each cell, the logarithm of how many n-grams fell into it over all documents."""
    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(ORDER_CELLS // STRIPES, np.int64)
        for counts in rows["counts"]:
            total += np.frombuffer(zstandard.decompress(counts), np.uint32)
        return pd.DataFrame({"stripe": [key[0]], "levels": [(2 * np.log2(total + 1)).astype(np.uint8).tobytes()]})

    parts = profile.where("stripe IS NOT NULL").select("stripe", "counts").groupBy("stripe").applyInPandas(merge, "stripe int, levels binary")
    levels = np.zeros((STRIPES, ORDER_CELLS // STRIPES), np.uint8)
    for row in parts.collect():
        levels[row["stripe"]] = np.frombuffer(row["levels"], np.uint8)
    return levels.reshape(-1)


def _prefixes(docs: DataFrame, size: int, percent: int, levels) -> DataFrame:
    """region (an n-gram), key, n and place of every n-gram in a set's prefix."""
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_held()
        level = levels.value
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = []
                for text in batch.slice(at, 1000).column("text").to_pylist():
                    found = ngram_set(text, size)
                    n = len(found)
                    if not n:
                        continue
                    length = n - -(-percent * n // 100) + 1
                    rank = (level[(found % np.uint64(ORDER_CELLS)).astype(np.int64)].astype(np.uint64) << np.uint64(56)) | (found >> np.uint64(8))
                    first = np.argpartition(rank, length - 1)[:length] if length < n else np.arange(n)
                    first = first[np.argsort(rank[first], kind="stable")]
                    key = fingerprint(found)
                    rows.append((found[first].view(np.int64), np.full(length, key), np.full(length, n, np.int32),
                                 np.arange(length, dtype=np.int32)))
                if rows:
                    yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*rows)], names=["region", "key", "n", "place"])

    return docs.select("text").mapInArrow(prefixes, "region long, key long, n int, place int")


def _may_link(percent: int, a: str, b: str):
    """Bounds on sizes and on places in the region that every similar pair passes in its first common region."""
    n, m, i, j = F.col(f"{a}.n"), F.col(f"{b}.n"), F.col(f"{a}.place"), F.col(f"{b}.place")
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & (F.least(n - i, m - j) * (100 + percent) >= (n + m) * percent)


def _measured(pairs: DataFrame, rows: DataFrame, known: DataFrame, size: int, percent: int) -> DataFrame:
    """Distinct pairs (a, b) with their distance, for those that their bit sketches let through."""
    side = lambda c: known.select(F.col("key").alias(c), F.col("n").alias(f"n_{c}"), F.col("bits").alias(f"bits_{c}"))
    differ = F.aggregate(F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    close = stored(pairs.distinct().join(side("a"), "a").join(side("b"), "b")
                   .where(differ * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)).select("a", "b"), "close-pairs")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [ngram_set(t, size) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([pa.array([fingerprint(s) for s in found], pa.int64()),
                                   pa.array([s.tobytes() for s in found], pa.binary())], names=["key", "ngrams"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distance, linked = [], []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                union = len(x) + len(y) - both
                distance.append(1 - both / union)
                linked.append(100 * both >= percent * union)
            yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array(distance, pa.float64()), pa.array(linked, pa.bool_())],
                                  names=["a", "b", "distance", "linked"])

    # Only texts in a close pair are read again: few beside the collection.
    keys = close.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    needed = stored(known.join(keys, "key", "left_semi").select("doc").distinct(), "needed-texts")
    sets = stored(rows.join(needed, "doc", "left_semi").select("text").mapInArrow(sets_of, "key long, ngrams binary"), "sets")
    whole = lambda c: sets.select(F.col("key").alias(c), F.col("ngrams").alias(f"set_{c}"))
    return stored(close.join(whole("a"), "a").join(whole("b"), "b").select("a", "b", "set_a", "set_b").mapInArrow(
        measure, "a long, b long, distance double, linked boolean").distinct(), "distances")


def connected(links: DataFrame) -> DataFrame:
    """key and label of every linked key, where the label is the smallest key reachable by ``links`` (a, b)."""
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("key")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["key"]).groupBy(F.col("a").alias("key")).agg(F.min("label").alias("near"))
        step = labels.join(near, "key").select("key", F.least("label", "near").alias("next"), F.col("label").alias("was"))
        jump = labels.select(F.col("key").alias("next"), F.col("label").alias("beyond"))
        new = stored(step.join(jump, "next", "left").select(
            "key", F.least("next", F.coalesce("beyond", "next")).alias("label"), "was"), "labels")
        if not new.where("label != was").head(1):
            return labels
        labels = new.select("key", "label")


def _group_labels(members: DataFrame, rows: DataFrame, known: DataFrame, size: int, percent: int) -> DataFrame:
    """key and label of every linked set, found region by region."""
    reach = (100 - percent) / 100 + 1e-9
    place = F.struct("place", "key", "n", "label")
    members = members.withColumn("label", F.col("key")).withColumn("distance", F.lit(None).cast("double"))
    labels = members.sparkSession.createDataFrame([], "key long, label long")
    shares = 0
    while True:
        # The set whose own n-grams end first is the likeliest centre of a group.
        open_ = members.groupBy("region").agg(F.count("*").alias("size"), F.min(place).alias("centre"), F.min("label").alias("least"),
                                              F.max("label").alias("most")).where("least != most").drop("least", "most")
        regions = stored(members.join(open_, "region"), "regions")
        small, large = regions.where(F.col("size") <= SMALL_REGION), regions.where(F.col("size") > SMALL_REGION)
        window = F.coalesce(F.abs(F.col("a.distance") - F.col("b.distance")) <= reach, F.lit(True))
        apart = (F.col("a.region") == F.col("b.region")) & (F.col("a.label") != F.col("b.label")) & _may_link(percent, "a", "b")
        inside = small.alias("a").join(small.alias("b"), apart & window & (F.col("a.key") < F.col("b.key")))

        # Two sets of different groups are never both in the centre's group, so all pivots but the centre lie outside it.
        pivots = large.where(F.col("key") == F.col("centre.key")).select("region", "key", "n", "place", "label", "distance")
        if shares:
            others = large.where(F.col("label") != F.col("centre.label"))
            picked = others.groupBy("region", F.pmod(F.xxhash64("key"), F.lit(shares))).agg(
                F.min(F.struct("place", "key", "n", "label", "distance")).alias("p")).select("region", "p.*")
            pivots = pivots.unionByName(picked)
        to_pivots = large.alias("a").join(pivots.alias("b"), apart & window)
        pairs = inside.select("a.key", "b.key").union(to_pivots.select("a.key", "b.key")).toDF("x", "y")
        found = _measured(pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")), rows, known, size, percent)
        labels = connected(found.where("linked").select("a", "b").union(labels))
        if not large.head(1):
            return labels
        to_centre = found.select("a", "b", "distance").union(found.select("b", "a", "distance")).toDF("key", "centre_key", "to_centre")
        rest = large.join(pivots.select("region", "key"), ["region", "key"], "left_anti").drop("label", "distance")
        members = (rest.withColumn("centre_key", F.col("centre.key")).join(to_centre, ["key", "centre_key"], "left")
                   .join(labels, "key", "left")
                   .select("region", "key", "n", "place", F.coalesce("label", "key").alias("label"), F.col("to_centre").alias("distance")))
        shares = 8 * shares or PIVOTS


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_shingles (the set's size) and component_id for every row.

    Two documents link when 100 * |common n-grams| >= ``percent`` * |all their
    n-grams|; component_id is the smallest id reachable by links.  Defined cases: a
    document without words is linked with nothing and keeps its own id; rows that
    share an id are one node of the graph each; rows with a
    null id are only linked by equal sets, and never name a group that has another id.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    profile = stored(_profile(rows, size), "profiles")
    levels = docs.sparkSession.sparkContext.broadcast(_frequency_levels(profile))
    known = profile.where("stripe IS NULL").drop("stripe", "counts")
    prefixes = stored(_prefixes(rows, size, percent, levels), "prefixes")
    shared = prefixes.groupBy("region").agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least != most")
    members = stored(prefixes.join(shared.select("region"), "region").distinct(), "shared-prefixes")
    one_each = known.groupBy("key").agg(F.min(F.struct(F.col("doc").isNull().alias("no_id"), "doc", "n", "bits")).alias("one")).select("key", "one.*")
    labels = _group_labels(members, rows, one_each, size, percent)
    grouped = known.select("doc", "n", "key").join(labels, "key", "left").withColumn("label", F.coalesce("label", "key"))
    names = grouped.where("n > 0").groupBy("label").agg(F.min("doc").alias("first"))
    return join_groups(grouped, names, ["label"], "left").select(
        F.col("doc").alias("doc_id"), F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("first")).otherwise(F.col("doc")).alias("component_id"))


def similar_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word sequences."""
    return similar_groups(read_table(spark, base, "documents"), size=3, percent=90)
