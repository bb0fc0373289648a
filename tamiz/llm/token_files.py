"""Token ids stored in blocks by patched frame of reference.

A block keeps its smallest id, the other ids as differences packed at the bit width that a given
share of them needs, and the few that need more in an exception list. Files are Parquet tables of
segments: runs of whole documents with their blocks and an index of where each block starts."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tamiz.llm.texts import quoted
from tamiz.llm.tokens import Encoder

BLOCK = 4096
SEGMENT = 1 << 16
WIDTH_SHARE = 0.95

SEGMENT_TYPE = ("part int, segment int, start long, documents array<{id}>, lengths array<long>, "
                "block_starts array<long>, minimums array<long>, widths array<int>, packed array<binary>, "
                "exception_places array<binary>, exception_values array<binary>")


def pack_block(ids: np.ndarray, share: float = WIDTH_SHARE) -> tuple[int, int, bytes, bytes, bytes]:
    """(minimum, width, packed differences, exception places, exception high bits)."""
    low = int(ids.min())
    rest = (ids - np.uint32(low)).astype(np.uint32)
    width = int(np.partition(rest, int(share * (len(rest) - 1)))[int(share * (len(rest) - 1))]).bit_length()
    high = rest >> np.uint32(width) if width < 32 else np.zeros_like(rest)
    places = np.flatnonzero(high)
    bits = np.unpackbits(rest.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - width:]
    return (low, width, np.packbits(bits).tobytes(), places.astype("<u4").tobytes(),
            high[places].astype("<u4").tobytes())


def unpack_block(n: int, low: int, width: int, packed: bytes, places: bytes, values: bytes) -> np.ndarray:
    """The ``n`` ids of a block."""
    bits = np.zeros((n, 32), np.uint8)
    if width:
        bits[:, 32 - width:] = np.unpackbits(np.frombuffer(packed, np.uint8), count=n * width).reshape(n, width)
    ids = np.packbits(bits, axis=1).view(">u4").ravel().astype(np.uint32)
    ids[np.frombuffer(places, "<u4")] |= np.frombuffer(values, "<u4") << np.uint32(width)
    return ids + np.uint32(low)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                      id_col: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write the ids in ascending order of id.

    NULL and empty texts hold the end id alone. Rows with a NULL id come first; rows that share
    an id follow each other in the order of their texts' hashes."""
    rows = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text)).alias("text"))
    order = ["id", F.xxhash64("text"), F.monotonically_increasing_id()]
    rows = rows.withColumns({"__hash": order[1], "__row": order[2]})
    kind = rows.schema["id"].dataType.simpleString()
    rows = rows.repartitionByRange("id", "__hash", "__row").sortWithinPartitions("id", "__hash", "__row")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = Encoder.load(tokenizer), np.array([end_id], "<u4").tobytes()
        part, number, start = TaskContext.get().partitionId(), 0, 0
        held, lengths, size = [], [], 0
        names, id_type = None, None

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(x for _, x in held), "<u4")
            begins = range(0, len(ids), BLOCK)
            blocks = list(zip(*[pack_block(ids[b:b + BLOCK]) for b in begins]))
            row = [part, number, start, [i for i, _ in held], lengths, list(begins), *map(list, blocks)]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(id_type), pa.list_(pa.int64()),
                     pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), *[pa.list_(pa.binary())] * 3]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=names)

        names = [f.split(" ")[0] for f in SEGMENT_TYPE.split(", ")]
        for batch in batches:
            id_type = batch.schema.field(0).type
            for key, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.ids(body) + end
                held.append((key, ids))
                lengths.append(len(ids) // 4)
                size += lengths[-1]
                if size >= SEGMENT:
                    yield segment()
                    number, start, held, lengths, size = number + 1, start + size, [], [], 0
        if held:
            yield segment()

    rows.select("id", "text").mapInArrow(encode, SEGMENT_TYPE.format(id=kind)).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, n_tokens, ids) per document; ``start`` counts the ids of all documents before
    it and ``ids`` are little-endian unsigned 32-bit integers."""
    stored = spark.read.parquet(path)
    kind = stored.schema["documents"].dataType.elementType.simpleString()
    # One row per file part: how many ids the earlier parts hold.
    parts = stored.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                total, begins = sum(row["lengths"]), row["block_starts"]
                sizes = [b - a for a, b in zip(begins, [*begins[1:], total])]
                blocks = zip(sizes, row["minimums"], row["widths"], row["packed"],
                             row["exception_places"], row["exception_values"])
                data = np.concatenate([unpack_block(*b) for b in blocks]).astype("<u4").tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                id_type = batch.schema.field("documents").type.value_type
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(ends), pa.int32()), pa.array(row["documents"], id_type),
                     pa.array(starts + row["start"], pa.int64()), pa.array(row["lengths"], pa.int64()),
                     pa.array([data[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary())],
                    names=["part", "id", "start", "n_tokens", "ids"])

    found = stored.mapInArrow(decode, f"part int, id {kind}, start long, n_tokens long, ids binary")
    return (found.join(F.broadcast(before), "part")  # one row per written part
            .select("id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"))


def checksum(ids: bytes) -> int:
    """Unsigned CRC-32 of ids stored as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids)
