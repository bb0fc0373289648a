"""Best-fit packing of token sequences in bulk-synchronous rounds.

Documents and gaps are range-sorted by size and held as runs of equal size, so the state of a
round is bounded by the sequence length and not by the corpus. In every round all documents of a
size band sweep for their successor among the gaps (the smallest gap that holds them), rank within
the run decides which document takes which gap, gaps shrink, and the next round begins. The rows
themselves are numbered and placed by distributed jobs."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tamiz.llm.texts import quoted
from tamiz.llm.tokens import Encoder
from tamiz.session import cut_lineage


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
                 id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts, append ``end_id`` and cut what is longer than ``capacity``.

    One row per piece: (id, piece, start, length, ids_crc32, task, rank), where ``rank`` counts the
    earlier pieces of the same length in the same task. NULL and empty texts hold the end id."""
    rows = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text)).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, seen = Encoder.load(tokenizer), np.array([end_id], "<u4").tobytes(), Counter()
        task = TaskContext.get().partitionId()
        for batch in batches:
            source, made = [], []
            for row, body in enumerate(batch.column(1).to_pylist()):
                ids = encoder.ids(body) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    size = len(part) // 4
                    source.append(row)
                    made.append((piece, at // 4, size, zlib.crc32(part), task, seen[size]))
                    seen[size] += 1
            columns = zip(*made) if made else [[]] * 6
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source, pa.int64())), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                names=["id", "piece", "start", "length", "ids_crc32", "task", "rank"])

    return rows.mapInArrow(encode, f"id {kind}, piece int, start long, length long, ids_crc32 long, task int, rank long")


def best_fit_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Place ``counts[length]`` pieces of every length, longest first, each in the smallest gap
    that holds it or in a new sequence.

    Sequences with the same gap form runs of consecutive numbers. A round takes the run of
    documents of one length, finds the successor run among the gaps, pairs both by rank and puts
    the shrunken gaps back. Returns rows (length, first rank, first sequence, offset): pieces of
    that length from that rank on go to consecutive sequences at that offset."""
    gaps: list[int] = []  # sorted sizes that occur
    runs: dict[int, list[tuple[int, int]]] = {}  # gap -> (first sequence, how many)
    plan, opened = [], 0

    def put(gap: int, first: int, n: int) -> None:
        if gap:
            if gap not in runs:
                insort(gaps, gap)
                runs[gap] = []
            runs[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            i = bisect_left(gaps, length)
            if i < len(gaps):
                gap = gaps[i]
                first, n = runs[gap].pop()
                if not runs[gap]:
                    del runs[gap], gaps[i]
            else:
                # New sequences take as many pieces of this length as fit, one after the other.
                gap, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            taken = min(n, left)
            plan.append((length, rank, first, capacity - gap))
            put(gap - length, first, taken)
            put(gap, first + taken, n - taken) if n > taken else None
            rank, left = rank + taken, left - taken
    return np.array(plan, np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; sequences have no holes.

    ``pieces`` comes from ``token_pieces``. Pieces are numbered within their length over all
    tasks, so equal lengths, however many, are spread over the tasks that made them. The plan has
    a row per pair of document run and gap run; it depends on the lengths that occur."""
    pieces = cut_lineage(pieces)
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = counts.select("length", "task", (F.sum("n").over(
        Window.partitionBy("length").orderBy("task")) - F.col("n")).alias("before"))
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = best_fit_runs(lengths, capacity)
    numbered = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("before"))
    numbered = numbered.select("id", "piece", "start", "length", "ids_crc32", "rank")
    # Runs in the order of (length, rank): a piece belongs to the last run that begins at or before it.
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    bounds = np.searchsorted(plan[:, 0], np.arange(capacity + 2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(i).to_numpy(zero_copy_only=False) for i in (3, 5))
            row = np.zeros(len(length), np.int64)
            for size in np.unique(length):
                here, (a, b) = length == size, bounds[size:size + 2]
                row[here] = a + np.searchsorted(plan[a:b, 1], rank[here], side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(plan[row, 2] + rank - plan[row, 1]), pa.array(plan[row, 3])],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    kind = numbered.schema["id"].dataType.simpleString()
    return numbered.mapInArrow(place, f"id {kind}, piece int, start long, length long, ids_crc32 long, "
                                      "sequence_id long, offset long")
