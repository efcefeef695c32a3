"""A binary store for token ids: byte- or bit-plane shuffled, zstandard-compressed frames.

Ids below 2**17 waste half of each 32-bit word, and their high bytes vary little.
A frame holds whole documents; its ids are cut into fixed-size blocks, each block
is transposed into planes (all lowest bytes, then the next, or single bits), and
every plane is compressed alone.  Frames lie in Parquet files under ``frames``,
so they go to any store that Spark writes to, and a lost task leaves no half
file.  ``index`` lists every frame with its first id's place in the whole stream.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.llm.frames import read_table
from clickpath.llm.token_ids import shared_definition, worker_encoder
from clickpath.session import scratch_path

FRAME_SCHEMA = ("shard int, frame int, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
                "plane_kind string, block_ids int, plane_bytes array<int>, planes binary")


def to_planes(ids: np.ndarray, kind: str) -> list[bytes]:
    """The planes of a block of 32-bit ids, lowest first: 4 of bytes or 32 of bits."""
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if kind == "byte":
        return [np.ascontiguousarray(rows[:, i]).tobytes() for i in range(4)]
    bits = np.unpackbits(rows, axis=1, bitorder="little")
    return [np.packbits(bits[:, i], bitorder="little").tobytes() for i in range(32)]


def from_planes(planes: list[bytes], count: int, kind: str) -> np.ndarray:
    """The ids that ``to_planes`` cut up."""
    if kind == "byte":
        rows = np.stack([np.frombuffer(p, np.uint8) for p in planes], axis=1)
    else:
        bits = np.stack([np.unpackbits(np.frombuffer(p, np.uint8), count=count, bitorder="little") for p in planes], axis=1)
        rows = np.packbits(bits, axis=1, bitorder="little")
    return np.ascontiguousarray(rows).view("<u4").reshape(-1)


def pack_ids(ids: np.ndarray, kind: str, block_ids: int, compressor) -> tuple[list[int], bytes]:
    """The compressed planes of all blocks in order, and their sizes."""
    parts = [compressor.compress(p) for at in range(0, len(ids), block_ids) for p in to_planes(ids[at:at + block_ids], kind)]
    return [len(p) for p in parts], b"".join(parts)


def unpack_ids(planes: bytes, sizes: list[int], n_ids: int, kind: str, block_ids: int) -> np.ndarray:
    """The ids of one frame."""
    expand, each = zstandard.ZstdDecompressor(), 4 if kind == "byte" else 32
    ends = np.cumsum([0, *sizes])
    parts = [expand.decompress(planes[a:b]) for a, b in zip(ends[:-1], ends[1:])]
    blocks = [from_planes(parts[i * each:(i + 1) * each], min(block_ids, n_ids - i * block_ids), kind)
              for i in range(len(parts) // each)]
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def write_token_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, plane_kind: str = "byte",
                      block_ids: int = 65_536, frame_ids: int = 262_144, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every text, append ``end_id``, and write all ids to a new store in ascending id order.

    A frame closes with the document that fills it, so only a document longer
    than ``frame_ids`` makes a longer one.  Defined cases: a null text is empty;
    null ids come first; rows with equal ids follow each other by text; an empty
    table makes an empty store.
    """
    spark = docs.sparkSession
    definition = shared_definition(spark, tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pack, shard = worker_encoder(definition.value), zstandard.ZstdCompressor(level=1), TaskContext.get().partitionId()
        names = [n.split()[0] for n in FRAME_SCHEMA.split(", ")]
        held, ids, total, frame = [], [], 0, 0

        def closed() -> pa.RecordBatch:
            stream = np.frombuffer(b"".join(held), "<u4")
            sizes, planes = pack_ids(stream, plane_kind, block_ids, pack)
            row = [shard, frame, len(stream), ids, [len(x) // 4 for x in held], plane_kind, block_ids, sizes, planes]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.string(),
                     pa.int32(), pa.list_(pa.int32()), pa.binary()]
            return pa.record_batch([pa.array([v], t) for v, t in zip(row, kinds)], names=names)

        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc, encoded in zip(part.column(0).to_pylist(), encoder.encode(texts)):
                    held.append(encoded + end)
                    ids.append(doc)
                    total += len(held[-1]) // 4
                    if total >= frame_ids:
                        yield closed()
                        held, ids, total, frame = [], [], 0, frame + 1
        if held:
            yield closed()

    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange(shards, "doc").sortWithinPartitions("doc", "text")
    ordered.mapInArrow(frames, FRAME_SCHEMA).write.option("compression", "none").parquet(os.path.join(path, "frames"))

    sizes = spark.read.parquet(os.path.join(path, "frames")).select("shard", "frame", "n_ids", F.size("doc_ids").alias("n_docs"))
    before = lambda w: F.coalesce(F.sum("n_ids").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per shard: as many as the write had tasks.
    shard_starts = sizes.groupBy("shard").agg(F.sum("n_ids").alias("n_ids")).select(
        "shard", before(Window.orderBy("shard")).alias("shard_start"))
    index = (sizes.withColumn("in_shard", before(Window.partitionBy("shard").orderBy("frame")))
             .join(shard_starts, "shard")
             .select("shard", "frame", (F.col("shard_start") + F.col("in_shard")).alias("start"), "n_ids", "n_docs"))
    index.write.parquet(os.path.join(path, "index"))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: doc_id, start (ids before it in the store), ids (packed 32-bit, little-endian)."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i].as_py() for n in batch.schema.names}
                ids = unpack_ids(row["planes"], row["plane_bytes"], row["n_ids"], row["plane_kind"], row["block_ids"])
                ends = np.cumsum(row["doc_lengths"])
                starts = ends - row["doc_lengths"]
                yield pa.record_batch([pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"], pa.int64()),
                                       pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                                      names=["doc_id", "start", "ids"])

    index = spark.read.parquet(os.path.join(path, "index")).select("shard", "frame", "start")
    frames = spark.read.parquet(os.path.join(path, "frames")).join(index, ["shard", "frame"])
    return frames.mapInArrow(documents, "doc_id long, start long, ids binary")


def token_store_job(spark: SparkSession, base: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents to a fresh store and report each from what reading it back gives."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = scratch_path(spark, "token-store")
    write_token_store(read_table(spark, base, "documents"), path, tokenizer_file)
    return read_token_store(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
