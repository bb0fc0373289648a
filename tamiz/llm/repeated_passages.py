"""Removal of passages that stand in more than one place of the corpus.

Every window of ``width`` words has an anchor: the smallest hash among the short runs of words
inside it. Equal windows have equal anchors, so an anchor occurs at least as often as its window.
A first pass counts anchors in a count-min sketch, merged over partitions; a second pass groups
exactly only those windows whose anchor the sketch counts twice or more, and so loses none."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tamiz.llm.texts import hashes, quoted, window_hashes, words

#: Cells of each of the two rows of the sketch, as a power of two. The merged sketch has one bit a
#: cell (32 MB in all); when a corpus fills it, more windows are grouped and the result is the same.
SKETCH_BITS = 27
SLICE_BITS = 21
#: Two hashes that name a text, of 64 and 30 bits: the first alone would meet its like among
#: billions of texts.
TEXT_KEY = ("text_key", "text_check")
#: Kinds of rows sent: a window that its chunk holds once, and a run of windows known to be repeated.
FIRST, KNOWN = 1, 2
#: Windows that a task holds before it sends them on.
CHUNK = 1 << 20


def _anchors(found: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window the position of its anchor, and the hashes of all short runs. The anchor
    is the smallest run of half the window's length, the first one among equals."""
    runs = window_hashes(found, max(width // 2, 1), seed=3)
    span = width - max(width // 2, 1) + 1
    n = len(found) - width + 1
    # Sliding minimum by doubling: best[i] is the best position among ``size`` runs from i on.
    best, size = np.arange(len(runs)), 1
    while size * 2 <= span:
        a, b = best[:-size], best[size:]
        best, size = np.where(runs[b] < runs[a], b, a), size * 2
    a, b = best[:n], best[span - size:span - size + n]
    return np.where(runs[b] < runs[a], b, a), runs


def _cells(anchor_hashes: np.ndarray) -> np.ndarray:
    """The cell of every anchor in both rows of the sketch; the second row follows the first."""
    shift = np.uint64(64 - SKETCH_BITS)
    other = (anchor_hashes * np.uint64(0x9E3779B97F4A7C15)) >> shift
    return np.stack([anchor_hashes >> shift, other + np.uint64(1 << SKETCH_BITS)])


def repeated_cells(texts: DataFrame, width: int) -> np.ndarray:
    """One bit per cell of the merged sketch: set when the cell counted two anchors or more.

    Partitions send the cells they touched, not whole sketches; cells are merged by slices."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [np.zeros((2, 0), np.uint64)]
            for text in batch.column(0).to_pylist():
                found = hashes(words(text))
                if len(found) >= width:
                    where, runs = _anchors(found, width)
                    seen.append(_cells(runs[np.unique(where)]))
            cells, n = np.unique(np.concatenate(seen, axis=1).ravel(), return_counts=True)
            slices = (cells >> np.uint64(SLICE_BITS)).astype(np.int32)
            edges = np.flatnonzero(np.diff(slices, prepend=-1))
            low = (cells & np.uint64((1 << SLICE_BITS) - 1)).astype("<u4")
            ends = [*edges[1:], len(cells)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(slices[edges], pa.int32()),
                 pa.array([low[a:b].tobytes() for a, b in zip(edges, ends)], pa.binary()),
                 pa.array([low[a:b][n[a:b] > 1].tobytes() for a, b in zip(edges, ends)], pa.binary())],
                names=["slice", "cells", "double"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The batches of one slice, one after the other."""
        once, twice, key = np.zeros(1 << SLICE_BITS, bool), np.zeros(1 << SLICE_BITS, bool), None
        for batch in batches:
            key = batch.column("slice")[0]
            for cells, double in zip(batch.column("cells").to_pylist(), batch.column("double").to_pylist()):
                cells = np.frombuffer(cells, "<u4")
                twice[cells[once[cells]]] = True
                once[cells] = True
                twice[np.frombuffer(double, "<u4")] = True
        yield pa.RecordBatch.from_arrays([pa.array([key.as_py()], pa.int32()), pa.array([np.packbits(twice).tobytes()], pa.binary())],
                                         names=["slice", "bits"])

    touched = texts.mapInArrow(count, "slice int, cells binary, double binary")
    merged = touched.groupBy("slice").applyInArrow(merge, "slice int, bits binary")
    bits = np.zeros(2 << SKETCH_BITS >> 3, np.uint8)
    step = 1 << SLICE_BITS >> 3
    for row in merged.toLocalIterator():  # a fixed number of slices of fixed size
        bits[row["slice"] * step:(row["slice"] + 1) * step] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _set(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Whether the bits of the cells are set (most significant bit first)."""
    byte = bits[(cells >> np.uint64(3)).astype(np.int64)]
    return (byte >> (np.uint8(7) - (cells & np.uint64(7)).astype(np.uint8))) & 1 == 1


def repeated_windows(texts: DataFrame, width: int) -> DataFrame:
    """(text_key, text_check, start, run): windows of a text whose words also stand elsewhere, as runs of
    consecutive starts. ``texts`` holds the text and the columns of ``TEXT_KEY``.

    Of each chunk of windows every distinct one is sent once; what the chunk itself repeats is
    known and needs no grouping. So a window that fills a third of the corpus sends a row a chunk,
    and copies of a text, which share its key, have their runs once."""
    shared = texts.sparkSession.sparkContext.broadcast(repeated_cells(texts.select("text"), width))

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for text, key, check in zip(*(column.to_pylist() for column in batch.columns)):
                found = hashes(words(text))
                if len(found) < width:
                    continue
                where, runs = _anchors(found, width)
                places = np.unique(where)
                maybe = np.zeros(len(runs), bool)
                maybe[places] = _set(shared.value, _cells(runs[places])).all(axis=0)
                start = np.flatnonzero(maybe[where])
                if len(start):
                    held.append((np.full(len(start), key, np.int64), np.full(len(start), check, np.int64), start,
                                 window_hashes(found, width, seed=1)[start].view(np.int64),
                                 window_hashes(found, width, seed=2)[start].view(np.int64)))
                    size += len(start)
                if size >= CHUNK:
                    yield _proposals(held)
                    held, size = [], 0
        if held:
            yield _proposals(held)

    sent = texts.select("text", *TEXT_KEY).mapInArrow(
        propose, "text_key long, place long, one long, two long")
    kind = F.shiftright("place", 32).bitwiseAND(F.lit(3))
    together = F.count(F.lit(1)).over(Window.partitionBy("one", "two"))
    return (sent.withColumn("together", together)
            .where((kind == KNOWN) | ((F.col("together") > 1) & (kind == FIRST)))
            .select("text_key", F.shiftright("place", 34).alias("text_check"),
                    F.col("place").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("start"),
                    F.when(kind == KNOWN, F.col("two")).otherwise(1).cast("int").alias("run"))
            .distinct())


def _proposals(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """The rows to send for the windows (text key, start, two hashes) of one chunk: the first of
    equal windows with its hashes (of kind 0 when the chunk itself repeats it), and all windows
    that the chunk repeats as ``known`` runs of consecutive starts, once for all copies of a text.

    To keep the shuffled rows narrow, ``place`` holds the text's second hash, the kind of row and
    the start; known runs carry their text and length in place of the window's hashes."""
    key, check, start, one, two = (np.concatenate(x) for x in zip(*held))
    order = np.lexsort((two, one))
    heads = np.flatnonzero(np.r_[True, (np.diff(one[order]) != 0) | (np.diff(two[order]) != 0)])
    copies = np.diff(np.r_[heads, len(order)])
    several = np.zeros(len(order), bool)
    several[order] = np.repeat(copies > 1, copies)
    sent = order[heads]
    known = np.flatnonzero(several)
    other_text = (np.diff(key[known]) != 0) | (np.diff(check[known]) != 0)
    breaks = np.flatnonzero(np.r_[True, (np.diff(start[known]) != 1) | other_text][:len(known)])
    runs, known = np.diff(np.r_[breaks, len(known)]), known[breaks]
    once = np.unique(np.stack([key[known], check[known], start[known], runs]), axis=1, return_index=True)[1]
    runs, known = runs[once], known[once]
    kind = np.where(several, 0, FIRST)
    place = (check << 34) + start
    columns = [(key[sent], key[known]), (place[sent] + (kind[sent] << 32), place[known] + (KNOWN << 32)),
               (one[sent], key[known]), (two[sent], runs)]
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in columns],
                                      names=["text_key", "place", "one", "two"])


def remove_repeated(docs: DataFrame, width: int = 35, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_words, n_removed, kept_text) for every row: the words of windows of ``width`` words
    that also start anywhere else in the corpus, the same text included, are removed; the other
    words are joined by one space.

    Windows are judged on the input. All copies of a passage go, the first one too. Texts shorter
    than a window keep their words; NULL and empty texts have none. Repeated rows count as copies."""
    rows = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text)).alias("text"))
    rows = rows.withColumns({"text_key": F.xxhash64("text"), "text_check": F.shiftright(F.xxhash64(F.lit(1), "text"), 34)})
    runs = repeated_windows(rows, width).groupBy(*TEXT_KEY).agg(
        F.collect_list("start").alias("starts"), F.collect_list("run").alias("runs"))
    marked = rows.join(runs, list(TEXT_KEY), "left").select("id", "text", "starts", "runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, texts = [], [], []
            for body, starts, runs in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3)):
                found = words(body)
                totals.append(len(found))
                if starts.is_valid:
                    begin = starts.values.to_numpy(zero_copy_only=False)
                    end = begin + runs.values.to_numpy(zero_copy_only=False) + width - 1
                    edge = np.bincount(begin, minlength=len(found) + 1) - np.bincount(end, minlength=len(found) + 1)
                    found = [found[i] for i in np.flatnonzero(np.cumsum(edge[:len(found)]) == 0)]
                removed.append(totals[-1] - len(found))
                texts.append(b" ".join(found).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())],
                names=["id", "n_words", "n_removed", "kept_text"])

    kind = marked.schema["id"].dataType.simpleString()
    return marked.mapInArrow(cut, f"id {kind}, n_words long, n_removed long, kept_text string")
